"""Routes: which stations a route serves, learned from its hits.

A route's set only grows.  Everything here is derived from two small
summaries of the hits, whose size depends on the network (routes, stations,
days) and not on the number of pings: when each (route, station) pair was
first seen, and the first and last hit of each route per UTC day.  Joining
pings or hits to those summaries needs no shuffle of the large side: they are
broadcast after a count of their rows, with a shuffle join beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import utc_date
from .sequence import spread
from ..session import bounded_broadcast

DAY_US = 86_400_000_000
# Each row of a route summary lists the route's stations, so fewer rows may be broadcast than usual.
SUMMARY_ROWS = 200_000


def learn_routes(hits: DataFrame) -> DataFrame:
    """Per route: ascending distinct stations of all its hits, and the hit count."""
    return hits.groupBy("route").agg(
        F.array_sort(F.collect_set("station_id")).alias("stations"),
        F.count(F.lit(1)).alias("n_hits"))


def _first_seen(hits: DataFrame, order: list[str]) -> DataFrame:
    """Per route, an array of (first occurrence, station) over its stations."""
    first = hits.groupBy("route", "station_id").agg(F.min(F.struct(*order)).alias("first"))
    return first.groupBy("route").agg(
        F.collect_list(F.struct("first", "station_id")).alias("seen"))


def route_changelog(hits: DataFrame) -> DataFrame:
    """The route's station set after every hit, in (moment, ping_id, station_id) order.

    A version is published even when the set did not change.  The set at a
    hit is the stations whose first hit comes at or before it, so each hit
    only needs its route's first-seen list, not the route's other hits.
    """
    order = ["moment", "ping_id", "station_id"]
    seen = bounded_broadcast(_first_seen(hits, order), SUMMARY_ROWS)
    h = hits.select("route", "ping_id", "station_id", "moment").join(seen, "route", "inner")
    here = F.struct(*[F.col(c) for c in order])
    stations = F.array_sort(F.transform(
        F.filter("seen", lambda s: s["first"] <= here), lambda s: s["station_id"]))
    return h.select("route", "ping_id", "station_id", F.col("moment").alias("version_ts"),
                    stations.alias("stations"))


def active_routes_at(hits: DataFrame, as_of) -> DataFrame:
    """Routes with a hit in [as_of - 1 day, as_of], with their stations up to as_of."""
    from .board import to_micros
    t = F.timestamp_micros(F.lit(to_micros(as_of)))
    seen = hits.where(F.col("moment") <= t).groupBy("route").agg(
        F.array_sort(F.collect_set("station_id")).alias("stations"),
        F.max("moment").alias("last_seen"))
    return seen.where(F.unix_micros("last_seen") >= F.unix_micros(t) - F.lit(DAY_US))


def route_days(hits: DataFrame) -> DataFrame:
    """Per route and UTC day: what a ping on that day needs to find its route's stations.

    ``first_today`` is the day's first hit; ``last_yesterday`` the previous
    day's last hit; ``seen`` the route's (first hit time, station) list.  A
    route is live for a ping at t when ``first_today <= t`` or
    ``last_yesterday >= t - 1 day``, which is exactly "a hit in [t - 1 day, t]".
    """
    per_day = hits.groupBy("route", utc_date("moment").alias("day")).agg(
        F.min("moment").alias("first_hit"), F.max("moment").alias("last_hit"))
    today = per_day.select("route", "day", F.col("first_hit").alias("first_today"),
                           F.lit(None).cast("timestamp").alias("last_yesterday"))
    tomorrow = per_day.select("route", F.date_add("day", 1).alias("day"),
                              F.lit(None).cast("timestamp").alias("first_today"),
                              F.col("last_hit").alias("last_yesterday"))
    days = today.unionByName(tomorrow).groupBy("route", "day").agg(
        F.min("first_today").alias("first_today"), F.max("last_yesterday").alias("last_yesterday"))
    seen = hits.groupBy("route", "station_id").agg(F.min("moment").alias("first")).groupBy(
        "route").agg(F.collect_list(F.struct("first", "station_id")).alias("seen"))
    return days.join(seen, "route", "inner")


CANDIDATE_COLUMNS = ["ping_id", "station_id", "vehicle_id", "route", "name", "lat", "lon", "moment"]


def prediction_candidates(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Fan each ping out to every station its route is known to serve.

    Only while the route was seen within the last day; passed stations are
    included, and the ping's own hits count.
    """
    p = clean.select(*[c for c in CANDIDATE_COLUMNS if c != "station_id"], utc_date("moment").alias("day"))
    return _fan_out(p, hits).select(*CANDIDATE_COLUMNS)


def candidates_by_day(pings: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of :func:`prediction_candidates` dealt by route and ``day``, with the other columns of ``pings``.

    Pings are dealt before they are fanned out, so each moves once and not once for each station.
    """
    return _fan_out(spread(pings.withColumn("day", utc_date("moment")), "route", "day"), hits)


def _fan_out(p: DataFrame, hits: DataFrame) -> DataFrame:
    rd = bounded_broadcast(route_days(hits), SUMMARY_ROWS)
    j = p.join(rd, ["route", "day"], "inner")
    t = F.col("moment")
    live = ((F.col("first_today") <= t)
            | (F.unix_micros("last_yesterday") >= F.unix_micros(t) - F.lit(DAY_US)))
    known = F.filter("seen", lambda s: s["first"] <= t)
    return (j.where(live).select(*p.columns, F.explode(known).alias("_s"))
             .select(*p.columns, F.col("_s.station_id").alias("station_id")))


def prediction_candidates_all_versions(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Candidates against every route version of the last day, not just the latest.

    Each hit h on p's route with moment in [p.moment - 1 day, p.moment] is a
    version whose stations are the route's set after h; one row per (p, h,
    station).  The result is quadratic in hits per route and day.  The band
    join runs per route and UTC day of the hit, each hit copied to its own
    day and the next; adaptive execution splits the hot route's partitions.
    """
    versions = route_changelog(hits).select(
        "route", F.col("ping_id").alias("version_ping_id"),
        F.col("station_id").alias("version_station_id"), F.col("version_ts"), "stations")
    v = (versions.withColumn("_d0", utc_date("version_ts"))
                 .withColumn("day", F.explode(F.array(F.col("_d0"), F.date_add("_d0", 1))))
                 .drop("_d0"))
    p = clean.select("ping_id", "route", "moment", utc_date("moment").alias("day"))
    t = F.unix_micros(p["moment"])
    vt = F.unix_micros(v["version_ts"])
    cond = ((p["route"] == v["route"]) & (p["day"] == v["day"])
            & (vt <= t) & (vt >= t - F.lit(DAY_US)))
    j = p.join(v, cond, "inner")
    return j.select(p["ping_id"], "version_ping_id", "version_station_id",
                    F.explode("stations").alias("station_id"))
