"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcast.llm.tables import WorkTables


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (columns ``a`` and ``b``) with the smallest node it reaches.

    The first round merges every node into its smallest neighbour, if that is
    below itself, which settles stars around a first text.  Later rounds go by
    hashes that change each time, so that long chains shrink as fast.  Returns
    node and component.
    """
    work = WorkTables(links.sparkSession, "components")
    links = links.select("a", "b")
    edges = work.save(links.union(links.select("b", "a")).where("a <> b").distinct())
    labels = work.save(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
    turn = -1
    while not edges.isEmpty():
        turn += 1
        priority = lambda c: F.struct(F.xxhash64(c, F.lit(turn)) if turn else F.lit(0), F.col(c))
        hook = edges.groupBy("a").agg(F.min(priority("b")).alias("best")).where(
            F.col("best") < priority("a")).select("a", F.col("best.b").alias("to"))
        onward = hook.select(F.col("a").alias("to"), F.col("to").alias("next"))
        hook = work.save(hook.join(onward, "to", "left").select("a", F.coalesce("next", "to").alias("to")))
        moved = lambda frame, c: (frame.join(hook.withColumnRenamed("a", c), c, "left")
                                  .withColumn(c, F.coalesce("to", c)).drop("to"))
        last = hook, labels, edges
        labels = work.save(moved(labels, "root"))
        edges = work.save(moved(moved(edges, "a"), "b").where("a <> b").distinct())
        work.drop(*last)
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
