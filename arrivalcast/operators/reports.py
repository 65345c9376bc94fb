"""Reports on how vehicles run, wait and report: run times, dwell times, shifting means, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import millis_between
from .model import MODEL_KEY
from .sequence import day_bucket, int_div, neighbours


def station_leg_times(visits: DataFrame) -> DataFrame:
    """Mean run time between stations that vehicles visit one after the other, per route.

    A run goes from departure to the next arrival; it is negative where the
    ranges of two stations overlap.
    """
    track = visits.select("vehicle_id", "route", "station_id", "first_ping_id", "arrived", "departed",
                          day_bucket("arrived").alias("_day"))
    runs = neighbours(track, ["vehicle_id"], "_day", ["arrived", "first_ping_id", "station_id"],
                      ["station_id", "arrived"]).where(F.col("next.station_id") != F.col("station_id"))
    return (runs.groupBy("route", F.col("station_id").alias("from_station_id"),
                         F.col("next.station_id").alias("to_station_id"))
            .agg(F.count(F.lit(1)).alias("runs"), F.sum(millis_between("departed", "next.arrived")).alias("total"))
            .select("route", "from_station_id", "to_station_id", "runs", int_div("total", "runs").alias("avg_ms")))


def visit_dwell_by_station_hour(visits: DataFrame) -> DataFrame:
    """Dwell times that 50, 95 and 99 % of the visits begun in an hour do not exceed, per station.

    Equal dwell times are counted first, so the ranking only sees distinct ones.
    """
    per_value = visits.groupBy("station_id", F.date_trunc("hour", "arrived").alias("hour"), "dwell_ms").agg(
        F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("station_id", "hour")
    ranked = per_value.withColumn("visits", F.sum("n").over(group)).withColumn(
        "upto", F.sum("n").over(group.orderBy("dwell_ms")))
    reached = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("visits"), F.col("dwell_ms")))
    return ranked.groupBy("station_id", "hour").agg(
        F.max("visits").alias("visits"), *(reached(p).alias(f"p{p}_ms") for p in (50, 95, 99)))


def model_drift(changelog: DataFrame) -> DataFrame:
    """Each model key's mean at the end of every day with a new version, and its change since the last such day."""
    last = changelog.groupBy(*MODEL_KEY, "day").agg(
        F.max_by("n", "version_ts").alias("n"), F.max_by("avg_ms", "version_ts").alias("avg_ms"))
    before = F.lag("avg_ms").over(Window.partitionBy(*MODEL_KEY).orderBy("day"))
    return last.withColumn("change_ms", F.col("avg_ms") - before)


def late_fence_notifications(events: DataFrame, allowance_us: int = 60_000_000) -> DataFrame:
    """Notifications logged more than the allowance after their stated time."""
    late = F.unix_micros("ingest_ts") - F.unix_micros("time") > allowance_us
    return events.where(late).select("event_offset", "vehicle_id", "has_nearby", "time", "ingest_ts",
                                     millis_between("time", "ingest_ts").alias("lag_ms"))
