"""A trained estimate of the time until a vehicle's next arrival at a station.

The plain mean of a cell counts every arrival of the next hour, also the second and
third pass of a station.  This model learns from the first arrival only.  It
holds the mean time for each (route, cell, station), and for ever fewer of
these, so that a route, cell or station that training never saw still gets an
estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import millis_between
from ..session import bounded_broadcast
from .model import CELL_KEY, with_cell
from .samples import HOUR_US, forward_interval_join
from .sequence import day_bucket, int_div, neighbours

# Which of route, cell and station a row of the model is not split by, as grouping bits.
BY_CELL, BY_ROUTE, BY_STATION, OVERALL = 0b000, 0b010, 0b110, 0b111


def first_arrivals(pings: DataFrame, hits: DataFrame, within_us: int = HOUR_US) -> DataFrame:
    """Each ping with every station that its vehicle reaches within the window, and the time until it first does.

    An arrival is the first one for exactly the pings after the arrival before
    it, so pairs are picked by the join itself and need no grouping.
    """
    reached = hits.select("vehicle_id", "station_id", F.col("moment").alias("arrival_ts")).distinct()
    reached = neighbours(reached.withColumn("_day", day_bucket("arrival_ts")), ["vehicle_id", "station_id"], "_day",
                         ["arrival_ts"], ["arrival_ts"]).select(
        "vehicle_id", "station_id", "arrival_ts", F.col("prev.arrival_ts").alias("_before"))
    pairs = forward_interval_join(pings, reached, "vehicle_id", "moment", "arrival_ts", within_us)
    first = pairs.where(F.col("_before").isNull() | (F.col("_before") < F.col("moment"))).drop("_before")
    return first.withColumn("actual_ms", millis_between("moment", "arrival_ts"))


def fit_arrival_model(arrivals: DataFrame) -> DataFrame:
    """Mean time to the first arrival, by cell, by route and station, by station and overall.

    ``arrivals`` has route, lat, lon, station_id and actual_ms.  Returns route,
    cell, station_id, ``level`` (what the row is split by), n, sum_ms and togo_ms.
    """
    sums = with_cell(arrivals).groupingSets([CELL_KEY, ["route", "station_id"], ["station_id"], []], *CELL_KEY).agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("n"), F.sum("actual_ms").alias("sum_ms"))
    return sums.where("n > 0").withColumn("togo_ms", int_div("sum_ms", "n"))


def estimate_arrivals(asked: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cell`` and ``togo_ms`` to rows with route, lat, lon and station_id.

    The model is as small as the network and is sent to the rows.  The most
    detailed level that knows the row decides.  With an empty model the
    estimate is half an hour; it is never null or negative.
    """
    part = lambda level, keys, name: bounded_broadcast(
        model.where(F.col("level") == level).select(*keys, F.col("togo_ms").alias(name)))
    overall = model.where(F.col("level") == OVERALL).agg(F.max("togo_ms").alias("_all"))  # one row in any case
    found = (with_cell(asked).join(part(BY_CELL, CELL_KEY, "_cell"), CELL_KEY, "left")
             .join(part(BY_ROUTE, ["route", "station_id"], "_route"), ["route", "station_id"], "left")
             .join(part(BY_STATION, ["station_id"], "_station"), "station_id", "left")
             .join(F.broadcast(overall), F.lit(True), "left"))
    levels = ["_cell", "_route", "_station", "_all"]
    return found.withColumn("togo_ms", F.coalesce(*levels, F.lit(1_800_000)).cast("long")).drop(*levels)


def compare_with_means(scored: DataFrame, means: DataFrame) -> DataFrame:
    """Mean absolute error of the estimates and of the cells' plain means, over the rows that have a mean.

    ``scored`` has route, geohash, station_id, togo_ms and actual_ms; ``means``
    is the travel-time model.  Returns one row: rows, model_error_ms, mean_error_ms.
    """
    means = bounded_broadcast(means.select("route", "geohash", "station_id", "avg_ms"))
    both = scored.join(means, ["route", "geohash", "station_id"])
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_ms")))
    return both.agg(F.count(F.lit(1)).alias("rows"), error("togo_ms").alias("model_error_ms"),
                    error("avg_ms").alias("mean_error_ms"))
