"""The travel-time model: mean time to each station per route and geohash cell.

Samples are grouped by (route, 7-character geohash of the ping, station).
Counts and sums are kept rather than means, so partial aggregates merge on
the map side before any shuffle and a hot key costs no more than a cold one.

"Latest sample" means greatest (arrival_ts, arrival_ping_id, ping_id).  It
is found with three chained groupings, per (key, arrival time, arrival), per
(key, arrival time) and per key, each keeping the latest row's fixed-width
values with ``max_by`` on a single ordering column.  Every step is then a
hash aggregation with map-side combining (a struct or string result would
force a sort of all samples), and the latest ping's name is attached by its
id at the end, on the few aggregated rows.

``sample_totals`` is that work up to the arrival time, which the model starts from.
It still has a row for each version of each key, so it is not stored or moved:
samples that come dealt by route and day are summed where they are.

The versions of the model and the as-of predictions have to put these rows in
order anyway.  They start from ``arrival_totals`` and ``arrival_sums``, which are grouped
once, and leave it to that order to bring equal arrival times together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import geohash_text, segment_key, with_geohash_code
from ..functions.timefn import floor_seconds, utc_date
from .samples import DEALT_BY
from .sequence import int_div, running_totals

MODEL_KEY = ["route", "geohash", "station_id"]
# Rows are grouped on the cell's integer code; the text is rendered afterwards.
CELL_KEY = ["route", "cell", "station_id"]
GEOHASH_PRECISION = 7


def with_cell(samples: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Add ``cell``, the integer code of the sample's geohash cell, unless it is there."""
    return samples if "cell" in samples.columns else with_geohash_code(samples, "lat", "lon", "cell", precision)


def _cell_to_text(df: DataFrame, precision: int) -> DataFrame:
    return df.withColumn("geohash", geohash_text("cell", precision))


def _per_arrival(samples: DataFrame, precision: int, also: Sequence[str] = ()) -> DataFrame:
    """Per key, arrival time and arrival: count, sum and the latest ping's values."""
    if "day" not in samples.columns:
        samples = samples.withColumn("day", utc_date("arrival_ts"))
    return with_cell(samples, precision).groupBy(*CELL_KEY, "day", "arrival_ts", "arrival_ping_id", *also).agg(
        F.count(F.lit(1)).alias("n"), F.sum("togo_ms").alias("s"),
        F.max("ping_id").alias("p"), F.max_by("togo_ms", "ping_id").alias("t"),
        F.max_by("lat", "ping_id").alias("la"), F.max_by("lon", "ping_id").alias("lo"))


def arrival_totals(samples: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Per key, arrival and name: the sample count ``n``, sum ``s`` and the latest ping's values.

    Several rows may share an arrival time.
    """
    return _per_arrival(samples, precision, ["name"])


def arrival_sums(samples: DataFrame, *times: str, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """The sample count ``n`` and sum ``s`` per key, ``day`` and the columns ``times``."""
    if "day" not in samples.columns:
        samples = samples.withColumn("day", utc_date("arrival_ts"))
    return with_cell(samples, precision).groupBy(*CELL_KEY, "day", *times).agg(
        F.count(F.lit(1)).alias("n"), F.sum("togo_ms").alias("s"))


def _roll_up(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Sum counts and sums over ``order`` values, keeping the values at the greatest one."""
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"),
        *[F.max_by(c, order).alias(c) for c in ("p", "t", "la", "lo")])


def sample_totals(samples: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Per key and distinct arrival time, with its ``day``: the sample count ``n``, sum ``s`` and latest sample."""
    return _roll_up(_per_arrival(samples, precision), CELL_KEY + ["day", "arrival_ts"], "arrival_ping_id")


def _attach_name(df: DataFrame, pings: DataFrame | None) -> DataFrame:
    """The name of the ping ``p``, from ``pings`` (one row per ping), or the rows' own.

    Where both are dealt by route and day (``pings`` once for each day it may be
    asked for), rows stay where they are.
    """
    if pings is None:
        return df.withColumnRenamed("name", "_name")
    if "arrival_day" in pings.columns:
        names = pings.select(F.col("ping_id").alias("p"), "route", F.col("arrival_day").alias("day"), "name")
        name = F.max("name").over(Window.partitionBy(*DEALT_BY, "p"))
        return df.unionByName(names, allowMissingColumns=True).withColumn("_name", name).where("cell is not null")
    return df.join(pings.select(F.col("ping_id").alias("p"), F.col("name").alias("_name")), "p", "left")


def learn_travel_times(totals: DataFrame, pings: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Mean time to go per (route, cell, station) over all history.

    ``avg_ms`` is ``sum_ms div n``, truncated toward zero; ``name``, ``lat``
    and ``lon`` come from the group's latest sample.  Means below zero are
    withheld.  ``totals`` are the ``sample_totals``; the latest sample's name
    is looked up in ``pings`` (``ping_id``, ``name``).
    """
    per_key = _roll_up(totals, CELL_KEY, "arrival_ts")
    out = _attach_name(_cell_to_text(per_key, precision), pings)
    return (out.withColumn("avg_ms", int_div("s", "n")).where(F.col("avg_ms") >= 0)
               .select(*MODEL_KEY, segment_key("route", "geohash", "station_id").alias("segment"),
                       "n", F.col("s").alias("sum_ms"), "avg_ms", F.col("_name").alias("name"),
                       F.col("la").alias("lat"), F.col("lo").alias("lon")))


def learn_travel_times_last_sample(totals: DataFrame, pings: DataFrame,
                                   precision: int = GEOHASH_PRECISION) -> DataFrame:
    """The other reading of the estimator: the latest sample's time, not the mean."""
    per_key = _roll_up(totals, CELL_KEY, "arrival_ts")
    out = _attach_name(_cell_to_text(per_key, precision), pings)
    return out.select(*MODEL_KEY, "n", F.col("t").alias("avg_ms"), F.col("_name").alias("name"),
                      F.col("la").alias("lat"), F.col("lo").alias("lon"))


def _running(versions: DataFrame, time_col: str, days: DataFrame | None = None) -> DataFrame:
    """Sums over all samples up to each distinct time, with the values of the latest one."""
    order = [c for c in (time_col, "arrival_ping_id", "p") if c in versions.columns]
    run = running_totals(versions, CELL_KEY, "day", order, ["n", "s"], dealt_by=DEALT_BY, parts=days,
                         last_of=time_col if len(order) > 1 else None)
    return (run.withColumnRenamed("run_n", "n_total").withColumnRenamed("run_s", "sum_ms")
               .withColumn("avg_ms", int_div("sum_ms", "n_total")))


def model_changelog(totals: DataFrame, pings: DataFrame | None = None, precision: int = GEOHASH_PRECISION,
                    days: DataFrame | None = None) -> DataFrame:
    """The running mean of each key after each distinct arrival time, with its UTC ``day``.

    Versions with a negative mean are not published but still count toward
    later versions.  A key's last version equals its model row.  ``totals`` are
    the ``arrival_totals``, or the ``sample_totals`` with the ``pings`` that have their names.
    ``days`` may give the ``arrival_sums`` of each day, which are otherwise made from ``totals``.
    """
    run = _running(totals, "arrival_ts", days).where(F.col("avg_ms") >= 0)
    out = _attach_name(_cell_to_text(run, precision), pings)
    return out.select(*MODEL_KEY, "day", F.col("arrival_ts").alias("version_ts"),
                      F.col("n_total").alias("n"), "sum_ms", "avg_ms", F.col("_name").alias("name"),
                      F.col("la").alias("lat"), F.col("lo").alias("lon"))


def learn_travel_times_ingest_clock(samples_ingest: DataFrame,
                                    precision: int = GEOHASH_PRECISION) -> DataFrame:
    """The model value a consumer ends up holding when versions follow log time.

    Versions are per distinct ``arrival_ingest_ts``; negative running means
    are withheld, so a key keeps its last non-negative version, and a key
    whose versions are all negative has no row.
    """
    if "day" not in samples_ingest.columns:
        samples_ingest = samples_ingest.withColumn("day", utc_date("arrival_ingest_ts"))
    per = arrival_sums(samples_ingest, "arrival_ingest_ts", precision=precision)
    days = arrival_sums(samples_ingest, precision=precision)
    published = _running(per, "arrival_ingest_ts", days).where(F.col("avg_ms") >= 0)
    t = "arrival_ingest_ts"
    last = published.groupBy(*CELL_KEY).agg(
        F.max(t).alias("version_ts"), F.max_by("n_total", t).alias("n"),
        F.max_by("sum_ms", t).alias("sum_ms"), F.max_by("avg_ms", t).alias("avg_ms"))
    return _cell_to_text(last, precision).select(*MODEL_KEY, "version_ts", "n", "sum_ms", "avg_ms")


def coalesce_updates(changelog: DataFrame, seconds: int = 1) -> DataFrame:
    """Keep only the last version of each key within each commit interval."""
    c = changelog.withColumn("interval_start", floor_seconds("version_ts", seconds))
    v = "version_ts"
    return c.groupBy(*MODEL_KEY, "day", "interval_start").agg(
        F.max(v).alias(v), F.max_by("n", v).alias("n"), F.max_by("sum_ms", v).alias("sum_ms"),
        F.max_by("avg_ms", v).alias("avg_ms")).drop("day")
