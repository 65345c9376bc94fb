"""Travel samples: how long each ping's vehicle really took to reach a station.

A forward interval join on vehicle id: ping p pairs with arrival a when
``p.t <= a.t <= p.t + within``.  An equi-join on the id alone would compare
every ping of a vehicle with every arrival of it; instead both sides also
join on a time bucket as wide as the window.  Each arrival is copied to its
own bucket and the one before, which are the only buckets its pings can be
in, so a task only ever compares one bucket of one vehicle's pings with two
buckets of its arrivals, however long the id lives.

There are many samples per ping, far more than may be moved or stored, and
they are mostly wanted by the ping's route.  ``dealt_samples`` therefore brings
pings and arrivals together by route and day and pairs them there, so that
whatever groups samples by these finds them in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import millis_between, utc_date
from .sequence import spread

SAMPLE_COLUMNS = ["ping_id", "arrival_ping_id", "station_id", "vehicle_id", "route", "name",
                  "lat", "lon", "arrival_ts", "togo_ms"]


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long")


def forward_interval_join(left: DataFrame, right: DataFrame, key, left_time: str,
                          right_time: str, within_us: int, how: str = "inner") -> DataFrame:
    """Pairs with equal ``key`` and ``left_time <= right_time <= left_time + within``.

    ``key`` is a column name or a list of them.  Both bounds are inclusive
    and compared at microsecond precision.  Columns of ``right`` must not
    clash with those of ``left`` except the keys.  With ``how="left"``,
    left rows without a partner are kept once with nulls.
    """
    keys = [key] if isinstance(key, str) else list(key)
    lb = left.withColumn("_lb", _bucket(F.col(left_time), within_us))
    rb = right.withColumnsRenamed({k: f"_rk_{k}" for k in keys})
    rb = (rb.withColumn("_rb0", _bucket(F.col(right_time), within_us))
            .withColumn("_rb", F.explode(F.array(F.col("_rb0"), F.col("_rb0") - 1)))
            .drop("_rb0"))
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    cond = F.col("_lb") == F.col("_rb")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_rk_{k}"))
    cond = cond & (lt <= rt) & (rt <= lt + F.lit(within_us))
    return lb.join(rb, cond, how).drop("_lb", "_rb", *[f"_rk_{k}" for k in keys])


HOUR_US = 3_600_000_000
# What samples are dealt by: the ping's route and the UTC day of the arrival.
DEALT_BY = ["route", "day"]


def dealt_samples(pings: DataFrame, arrivals: DataFrame, ping_time: str, arrival_time: str,
                  within_us: int = HOUR_US) -> DataFrame:
    """The pairs of :func:`forward_interval_join` on ``vehicle_id``, dealt by ``DEALT_BY``.

    Returns the columns of ``pings`` and ``arrivals`` and ``day``.  A vehicle's
    arrivals of a bucket and day travel as one list to each route that its pings
    of the bucket name, and a ping goes to each day that its window touches.
    """
    end = F.timestamp_micros(F.unix_micros(ping_time) + F.lit(within_us))
    asked = pings.withColumn("_bucket", _bucket(F.col(ping_time), within_us))
    routes = asked.select("vehicle_id", "_bucket", "route").distinct()
    days = F.sequence(utc_date(ping_time), utc_date(end))
    bucket = _bucket(F.col(arrival_time), within_us)
    columns = [c for c in arrivals.columns if c != "vehicle_id"]
    reached = (arrivals.select("vehicle_id", F.explode(F.array(bucket, bucket - 1)).alias("_bucket"),
                               utc_date(arrival_time).alias("day"), F.struct(*columns).alias("_arrival"))
               .groupBy("vehicle_id", "_bucket", "day").agg(F.collect_list("_arrival").alias("_arrivals"))
               .join(routes, ["vehicle_id", "_bucket"]))
    both = spread(asked.withColumns({"day": F.explode(days), "_asks": F.lit(True)})
                  .unionByName(reached, allowMissingColumns=True), *DEALT_BY)
    here = Window.partitionBy(*DEALT_BY, "vehicle_id", "_bucket")
    pairs = (both.withColumn("_arrivals", F.first("_arrivals", ignorenulls=True).over(here)).where("_asks")
             .select(*pings.columns, "day", F.inline("_arrivals")))
    ahead = F.unix_micros(arrival_time) - F.unix_micros(ping_time)
    return pairs.where((ahead >= 0) & (ahead <= within_us))


def travel_samples(clean: DataFrame, hits: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """Label each clean ping with the time to every arrival of its vehicle in the next hour.

    Arrivals are hits; a ping pairs with its own hits (0 ms) too.  The window
    runs on the stated position time ``moment``.
    """
    pairs = forward_interval_join(
        clean.select("ping_id", "vehicle_id", "route", "name", "lat", "lon", "moment"),
        _arrivals(hits), "vehicle_id", "moment", "arrival_ts", within_us)
    return pairs.withColumn("togo_ms", millis_between("moment", "arrival_ts")).select(*SAMPLE_COLUMNS)


def _arrivals(hits: DataFrame) -> DataFrame:
    return hits.select("vehicle_id", F.col("ping_id").alias("arrival_ping_id"), "station_id",
                       F.col("moment").alias("arrival_ts"))


def travel_samples_by_day(pings: DataFrame, hits: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """The rows of :func:`travel_samples` dealt by route and ``day``, with the other columns of ``pings``."""
    pairs = dealt_samples(pings, _arrivals(hits), "moment", "arrival_ts", within_us)
    return pairs.withColumn("togo_ms", millis_between("moment", "arrival_ts"))


def each_arrival_day(pings: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """``ping_id``, ``route`` and ``name`` for each ``arrival_day`` on which a ping's samples may end, dealt by both."""
    end = F.timestamp_micros(F.unix_micros("moment") + F.lit(within_us))
    days = F.sequence(utc_date("moment"), utc_date(end))
    return spread(pings.select("ping_id", "route", "name", F.explode(days).alias("arrival_day")), "route", "arrival_day")


def hits_by_asking_route(pings: DataFrame, hits: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """Hits with the buckets of time whose pings they may follow, dealt by those pings' ``route`` and ``day``."""
    bucket = _bucket(F.col("moment"), within_us)
    routes = pings.select("vehicle_id", bucket.alias("_bucket"), "route", utc_date("moment").alias("day")).distinct()
    reached = hits.select("vehicle_id", "station_id", "moment", F.explode(F.array(bucket, bucket - 1)).alias("_bucket"))
    return spread(reached.join(routes, ["vehicle_id", "_bucket"]), *DEALT_BY)


def travel_samples_ingest_clock(clean: DataFrame, hits: DataFrame,
                                within_us: int = HOUR_US) -> DataFrame:
    """As :func:`travel_samples`, but the window runs on log arrival time.

    A hit's log time is that of its ping.  The duration is still measured on
    the stated times, so it is negative when clocks disagree.
    """
    arrivals = _logged_arrivals(clean, hits)
    pairs = forward_interval_join(
        clean.select("ping_id", "vehicle_id", "route", "name", "lat", "lon", "moment", "ingest_ts"),
        arrivals, "vehicle_id", "ingest_ts", "arrival_ingest_ts", within_us)
    return pairs.select(
        "ping_id", "arrival_ping_id", "station_id", "vehicle_id", "route", "name", "lat", "lon",
        "arrival_ts", "arrival_ingest_ts", millis_between("moment", "arrival_ts").alias("togo_ms"))


def _logged_arrivals(clean: DataFrame, hits: DataFrame) -> DataFrame:
    logged = clean.select(F.col("ping_id").alias("arrival_ping_id"), F.col("ingest_ts").alias("arrival_ingest_ts"))
    return _arrivals(hits).join(logged, "arrival_ping_id")


def ingest_clock_samples_by_day(pings: DataFrame, hits: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """The rows of :func:`travel_samples_ingest_clock` dealt by route and ``day`` of the arrival's log time."""
    pairs = dealt_samples(pings, _logged_arrivals(pings, hits), "ingest_ts", "arrival_ingest_ts", within_us)
    return pairs.withColumn("togo_ms", millis_between("moment", "arrival_ts"))
