"""Operational reports over hits, visits and the raw ping log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import floor_seconds, millis_between, utc_date
from .sequence import day_bucket, neighbours

HOUR_US = 3_600_000_000


def arrivals_per_station_hour(hits: DataFrame) -> DataFrame:
    """Hits and distinct vehicles per station and UTC hour."""
    return hits.groupBy("station_id", floor_seconds("moment", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("vehicle_id").alias("vehicles"))


def distinct_vehicles_per_station_day(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per station and UTC day, estimated with HyperLogLog++.

    The sketches merge on the map side, so no vehicle ids are shuffled; at
    ``rsd=0.01`` the estimate is within 5 % with overwhelming probability,
    and exact to within 1 for small counts.
    """
    return hits.groupBy("station_id", utc_date("moment").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"))


def route_headways(visits: DataFrame) -> DataFrame:
    """Time between successive visits at each station of each route.

    Visits are ordered by (arrived, vehicle_id, first_ping_id); the first
    visit of a (route, station) has no headway.
    """
    v = visits.withColumn("_day", day_bucket("arrived"))
    n = neighbours(v, ["route", "station_id"], "_day", ["arrived", "vehicle_id", "first_ping_id"],
                   ["vehicle_id", "arrived"])
    return (n.where(F.col("prev").isNotNull())
             .select("route", "station_id", "vehicle_id", "first_ping_id", "arrived",
                     F.col("prev.vehicle_id").alias("prev_vehicle_id"),
                     millis_between(F.col("prev.arrived"), F.col("arrived")).alias("headway_ms")))


def duplicate_ping_report(pings: DataFrame) -> DataFrame:
    """Records, distinct pings and redeliveries per UTC day of log arrival."""
    return (pings.groupBy(utc_date("ingest_ts").alias("day"))
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.countDistinct("ping_id").alias("distinct_pings"))
                 .withColumn("repeats", F.col("records") - F.col("distinct_pings")))


def late_pings(pings: DataFrame, lateness_us: int = HOUR_US) -> DataFrame:
    """Pings logged more than ``lateness_us`` after their stated time (strictly)."""
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("moment")
    return (pings.where(F.col("moment").isNotNull() & (lag_us > F.lit(lateness_us)))
                 .dropDuplicates(["ping_id"])
                 .select("ping_id", "vehicle_id", "route", "moment", "ingest_ts",
                         millis_between("moment", "ingest_ts").alias("lag_ms")))


def ingest_lag_quantiles(pings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of ingest lag per route and day.

    Percentile sketches merge on the map side, so the hot route costs no
    more than the others; each value is an observed lag whose rank is within
    ``1 / accuracy`` of n of the exact rank.
    """
    d = (pings.where(F.col("moment").isNotNull() & F.col("route").isNotNull())
              .dropDuplicates(["ping_id"]))
    lag = ((F.unix_micros("ingest_ts") - F.unix_micros("moment")) / F.lit(1000.0)).alias("lag_ms")
    q = d.select("route", utc_date("moment").alias("day"), lag).groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("route", "day", "n", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))
