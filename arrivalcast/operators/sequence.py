"""Ordered-sequence building blocks that stay balanced when one key is hot.

A window partitioned by a key alone puts all of that key's rows in one task.
These helpers partition by the key *and* a time bucket (a day, say), so a task
holds at most one bucket of one key, and carry state across buckets through a
small per-(key, bucket) summary: the previous non-empty bucket's last row,
the next one's first row, and row counts or totals of earlier buckets.  The
results are exact and equal the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 4


def neighbours(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
               carry: Sequence[str], position: str | None = None) -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``carry`` for the adjacent rows.

    Rows are ordered by ``order`` within ``keys`` across all buckets; the order
    must be total and ``bucket`` must not decrease along it.  With
    ``position`` set, also add the row's 1-based place in that order.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    part = keys + [bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*carry)
    local = (df.withColumn("_lprev", F.lag(row).over(w))
               .withColumn("_lnext", F.lead(row).over(w)))
    if position:
        local = local.withColumn("_lpos", F.row_number().over(w))

    ord_key = F.struct(*order)
    summary = df.groupBy(*part).agg(
        F.min_by(row, ord_key).alias("_first"),
        F.max_by(row, ord_key).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    wb = Window.partitionBy(*keys).orderBy(bucket)
    edges = summary.select(
        *part,
        F.lag("_last").over(wb).alias("_carry_prev"),
        F.lead("_first").over(wb).alias("_carry_next"),
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out = local.join(edges, part, "inner")
    out = (out.withColumn("prev", F.coalesce("_lprev", "_carry_prev"))
              .withColumn("next", F.coalesce("_lnext", "_carry_next")))
    if position:
        out = out.withColumn(position, F.col("_offset") + F.col("_lpos"))
        out = out.drop("_lpos")
    return out.drop("_lprev", "_lnext", "_carry_prev", "_carry_next", "_offset")


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal the rows of ``df`` by the columns ``by``.

    Frames dealt by the same columns can be united, and grouped or windowed by
    these columns and any others, without moving a row again.  What is made of
    the rows afterwards may be much larger than they are, so there are
    ``SPREAD`` times as many partitions as in other shuffles, and they stay apart.
    """
    return df.repartition(SPREAD * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def running_totals(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                   values: Sequence[str], prefix: str = "run_", dealt_by: Sequence[str] = (),
                   parts: DataFrame | None = None, last_of: str | None = None) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered by ``order`` within ``keys``; ``bucket`` must not decrease
    along that order.  Totals of earlier buckets come from a per-(key, bucket)
    summary, so no task ever holds more than one bucket of one key.  They join
    the sequence as its first row.  Rows dealt (see :func:`spread`) by
    ``dealt_by``, some of the keys and the bucket, stay where they are.

    ``parts`` may give the same keys, buckets and totals in rows that are cheaper
    to make than ``df``.  With ``last_of``, the first column of ``order``, only the last of
    the rows with an equal value is kept, which has the sums of them all.
    """
    keys, order, values = list(keys), list(order), list(values)
    part = keys + [bucket]
    ordered = Window.partitionBy(*part).orderBy(F.desc("_opening"), *order)
    w = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = (df if parts is None else parts).groupBy(*part).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    opening = summary.select(*part, *[F.sum(f"_t_{v}").over(wb).alias(v) for v in values]).where(
        F.coalesce(*values).isNotNull()).withColumn("_opening", F.lit(True))
    if dealt_by:
        opening = spread(opening, *dealt_by)
    rows = df.withColumn("_opening", F.lit(False)).unionByName(opening, allowMissingColumns=True)
    added = {f"{prefix}{v}": F.sum(v).over(w) for v in values}
    if last_of is None:
        return rows.withColumns(added).where(~F.col("_opening")).drop("_opening")
    run = rows.withColumns(added | {"_next": F.lead(last_of).over(ordered)})
    last = F.col("_next").isNull() | (F.col("_next") != F.col(last_of))
    return run.where(~F.col("_opening") & last).drop("_opening", "_next")


def day_bucket(ts: str | Column) -> Column:
    """Whole days since the epoch (UTC) of a timestamp, as a bucket number."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("long")


def int_div(numerator: str, denominator: str) -> Column:
    """Integer division of two long columns, truncated toward zero."""
    return F.expr(f"`{numerator}` div `{denominator}`")


def running_max(df: DataFrame, bucket: str, order: Sequence[str], value: str,
                out: str, inclusive: bool = False, carry_in: Column | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the rows before this one in ``order``.

    The whole frame is one sequence (no key), so the work is spread over
    ``bucket`` ranges, which must not decrease along ``order``; each bucket
    gets the maximum of all earlier buckets from a small summary.  With
    ``inclusive`` the row itself counts.  ``carry_in`` seeds the maximum
    (the state left by earlier data).
    """
    order = list(order)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_lmax", F.max(value).over(w))
    summary = df.groupBy(bucket).agg(F.max(value).alias("_bmax"))
    wb = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(bucket, F.max("_bmax").over(wb).alias("_omax"))
    out_col = F.greatest(F.col("_lmax"), F.col("_omax"))
    if carry_in is not None:
        out_col = F.greatest(out_col, carry_in)
    return local.join(offsets, bucket, "inner").withColumn(out, out_col).drop("_lmax", "_omax")
