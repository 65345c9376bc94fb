"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard.  Only a shard
over its byte limit is split, on one more bit, until all fit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def _split(rows: DataFrame, bits: int, base: int, max_bytes: int) -> DataFrame:
    """Directory entries of ``bits`` bits with the shallowest depth whose bucket fits.

    Entries whose bucket is over the limit even at ``bits`` bits get no depth.
    """
    entries = rows.groupBy(_prefix(bits).alias("entry")).agg(F.sum("n_bytes").alias("n_bytes"))
    levels = entries.select("entry", "n_bytes", F.explode(F.sequence(F.lit(base), F.lit(bits))).alias("depth"))
    bucket = F.expr(f"shiftrightunsigned(entry, {bits} - depth)")
    sizes = levels.groupBy("depth", bucket.alias("bucket")).agg(F.sum("n_bytes").alias("shard_bytes"))
    fits = (levels.select("entry", "depth", bucket.alias("bucket"))
            .join(sizes.where(F.col("shard_bytes") <= max_bytes), ["depth", "bucket"])
            .groupBy("entry").agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("shard")))
    return entries.select("entry").join(fits, "entry", "left")


def assign_shards(rows: DataFrame, key: list[Column], n_bytes: Column, keep: list[Column],
                  max_bytes: int) -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` bytes.

    Returns the ``keep`` columns with ``shard`` (the hash prefix as binary
    digits; the whole table is ``-``), ``n_bytes`` and ``shard_bytes``.  Null
    sizes count as 0.  Rows whose hashes are equal cannot be told apart by
    more bits: they are cut into overflow pages ``prefix.0``, ``prefix.1`` …
    by running size, so only a single row over the limit makes a page that
    is over it.
    """
    names = rows.select(*keep).columns
    left = rows.select(F.struct(*keep).alias("keep"), F.xxhash64(*key).alias("hash"),
                       F.coalesce(n_bytes, F.lit(0)).cast("long").alias("n_bytes"))
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    base, done = 0, []
    bits = min(HASH_BITS, max(1, math.ceil(math.log2(max(1, total / max_bytes))) + 4))
    while True:
        directory = _split(left, bits, base, max_bytes).checkpoint()
        placed = left.withColumn("entry", _prefix(bits)).join(directory, "entry")
        done.append(placed.where("shard is not null").select(
            "keep", "n_bytes", F.col("shard.shard_bytes").alias("shard_bytes"),
            F.when(F.col("shard.depth") == 0, "-").otherwise(
                F.expr("lpad(bin(shard.bucket), shard.depth, '0')")).alias("shard")))
        left = placed.where("shard is null").select("keep", "hash", "n_bytes")
        if directory.where("shard is null").isEmpty():
            break
        if bits == HASH_BITS:
            done.append(_overflow_pages(left, max_bytes))
            break
        base, bits = bits + 1, min(HASH_BITS, bits + 12)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(*(F.col("keep").getField(c).alias(c) for c in names),
                      "shard", "n_bytes", "shard_bytes")


def _overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Pages of under ``max_bytes`` for rows of one hash; a large row has its own page."""
    prefix = F.expr(f"lpad(bin(shiftrightunsigned(hash, {64 - HASH_BITS})), {HASH_BITS}, '0')")
    same = Window.partitionBy("prefix").orderBy("n_bytes").rowsBetween(Window.unboundedPreceding, 0)
    half = max(1, max_bytes // 2)
    paged = (rows.withColumn("prefix", prefix)
             .withColumn("page", F.when(F.col("n_bytes") > half, -F.row_number().over(
                 Window.partitionBy("prefix").orderBy("n_bytes")))
                 .otherwise(F.floor(F.sum("n_bytes").over(same) / half))))
    page = Window.partitionBy("prefix", "page")
    return paged.select("keep", "n_bytes", F.sum("n_bytes").over(page).alias("shard_bytes"),
                        F.concat_ws(".", "prefix", F.col("page").cast("string")).alias("shard"))


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write rows that have a shard as Parquet, one folder for each shard."""
    rows.repartition(shard).write.partitionBy(shard).parquet(path)
