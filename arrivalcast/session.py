"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is only broadcast when it has at most this many rows; beyond
# that the join falls back to a shuffle join that Spark plans on its own.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage-cutting tables live below it, so
    that every executor and a restarted driver see them.  The setting is read
    from the session; it is an error for it to be missing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts rows, so use it on dimensions whose size does not grow
    with the fact data (stations, per-route summaries).  When the count is
    over ``max_rows`` the frame is returned unmarked and the join it feeds is
    planned as a shuffle join, which also works at any size.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df
