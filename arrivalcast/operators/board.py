"""Station boards: which vehicles are expected at a station, and in how long.

Published estimates are named by the station valid when they were logged,
grouped into epoch-aligned one-second windows per station, and a board at
time ``as_of`` merges the windows starting in ``[as_of - 2 s, as_of]``, the
latest estimate per vehicle winning.  Estimates are shown as published,
not reduced by their age.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import floor_seconds
from ..session import DEFAULT_BROADCAST_ROWS, bounded_broadcast

LOOKBACK_US = 2_000_000
SECOND_US = 1_000_000
_LATEST = ["ingest_ts", "eta_offset"]


def to_micros(t) -> int:
    """Microseconds since the epoch of an int (already microseconds), a datetime
    (naive means UTC) or ISO-8601 text."""
    if isinstance(t, int):
        return t
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(us: int) -> Column:
    """A timestamp literal from epoch microseconds, independent of the session zone."""
    return F.timestamp_micros(F.lit(us))


def board_time_range(as_of) -> tuple[int, int]:
    """Inclusive log-time bounds (microseconds) of the records a board at as_of can use.

    A record counts when its window starts at or after ``as_of - 2 s`` and it
    was logged by ``as_of``; windows are whole seconds, so that is a log time
    from the first whole second at or after ``as_of - 2 s`` up to ``as_of``.
    """
    a = to_micros(as_of)
    lo = -((-(a - LOOKBACK_US)) // SECOND_US) * SECOND_US
    return lo, a


def named_predictions(decoded: DataFrame, stations: DataFrame,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach the station name valid at each record's log time; unknown stations are dropped.

    ``stations`` holds versions with ``station_id, payload_id, name,
    valid_from, valid_to``.  A version whose payload names another station
    than its key fails the query rather than mislabel a board.
    """
    d = decoded.where(F.col("vehicle_id").isNotNull() & F.col("togo_ms").isNotNull()
                      & F.col("station_id").isNotNull())
    st = bounded_broadcast(
        stations.select(F.col("station_id").alias("_sid"), "payload_id",
                        F.col("name").alias("_name"), "valid_from", "valid_to"),
        broadcast_rows)
    t = d["ingest_ts"]
    j = d.join(st, (d["station_id"] == st["_sid"]) & (st["valid_from"] <= t)
               & (st["valid_to"].isNull() | (t < st["valid_to"])), "inner")
    checked = F.when(F.col("payload_id") == F.col("station_id"), F.col("_name")).otherwise(
        F.raise_error(F.concat(F.lit("station record keyed "), F.col("_sid").cast("string"),
                               F.lit(" names another station"))))
    return j.select("eta_offset", "vehicle_id", "route", "togo_ms", "station_id",
                    checked.alias("station_name"), "ingest_ts")


def _latest_per(df: DataFrame, keys: list[str], group_name_keys: list[str]) -> DataFrame:
    """Latest record per ``keys`` and the latest station name per ``group_name_keys``."""
    per = df.groupBy(*keys).agg(F.max_by(
        F.struct("togo_ms", "station_name", *_LATEST), F.struct(*_LATEST)).alias("_r"))
    w = Window.partitionBy(*group_name_keys)
    name = F.max_by(F.col("_r.station_name"), F.struct("_r.ingest_ts", "_r.eta_offset")).over(w)
    return per.select(*keys, name.alias("station_name"),
                      F.col("_r.togo_ms").alias("ms_until_arrival"))


def station_windows(named: DataFrame) -> DataFrame:
    """Per station, one-second window and vehicle: the vehicle's latest estimate."""
    w = named.withColumn("window_start", floor_seconds("ingest_ts", 1))
    out = _latest_per(w, ["station_id", "window_start", "vehicle_id"], ["station_id", "window_start"])
    return out.select("station_id", "window_start", "vehicle_id",
                      (F.col("window_start") + F.expr("INTERVAL 1 SECOND")).alias("window_end"),
                      "station_name", "ms_until_arrival")


def within_board_range(df: DataFrame, as_of, time_col: str = "ingest_ts") -> DataFrame:
    """Rows logged in the range a board at ``as_of`` reads; pushes down to the scan."""
    lo, hi = board_time_range(as_of)
    return df.where((F.col(time_col) >= ts_lit(lo)) & (F.col(time_col) <= ts_lit(hi)))


def station_board(named: DataFrame, as_of) -> DataFrame:
    """Every station's board at ``as_of``: latest estimate per (station, vehicle)."""
    kept = within_board_range(named, as_of)
    return _latest_per(kept, ["station_id", "vehicle_id"], ["station_id"]).select(
        "station_id", "vehicle_id", "station_name", "ms_until_arrival")


def station_window_fetch(named: DataFrame, station_id: int, as_of) -> DataFrame:
    """One station's windows starting in [as_of - 2 s, as_of], from records logged by as_of."""
    a = to_micros(as_of)
    kept = named.where((F.col("station_id") == F.lit(station_id))
                       & (F.col("ingest_ts") <= ts_lit(a))
                       & (F.col("ingest_ts") >= ts_lit(board_time_range(as_of)[0])))
    w = station_windows(kept)
    return (w.where(F.col("window_start") >= ts_lit(a - LOOKBACK_US))
             .select("window_start", "vehicle_id", "station_name", "ms_until_arrival"))


def _entry() -> Column:
    return F.struct(F.col("vehicle_id").alias("trainName"),
                    F.col("ms_until_arrival").alias("msUntilArrival"))


def station_board_lists(board: DataFrame) -> DataFrame:
    """Each station's board as a list of {trainName, msUntilArrival} sorted by trainName."""
    return board.groupBy("station_id").agg(
        F.max("station_name").alias("station_name"),
        F.array_sort(F.collect_list(_entry())).alias("expected"))


def station_board_for_station(board: DataFrame, station_id: int) -> DataFrame:
    """The answer to a board request: always one row, an empty list when nothing is due."""
    spark = board.sparkSession
    one = spark.range(1).select(F.lit(station_id).cast("int").alias("station_id"))
    lists = station_board_lists(board.where(F.col("station_id") == F.lit(station_id)))
    j = one.join(lists, "station_id", "left")
    empty = F.array().cast("array<struct<trainName:string,msUntilArrival:bigint>>")
    return j.select("station_id", "station_name",
                    F.coalesce(F.col("expected"), empty).alias("expected"))


def station_board_json(one_station: DataFrame) -> DataFrame:
    """The board request's JSON body: stationName and the expected list."""
    body = F.to_json(F.struct(F.col("station_name").alias("stationName"), "expected"),
                     {"ignoreNullFields": "false"})
    return one_station.select("station_id", body.alias("body"))


def board_replay(named: DataFrame, start=None, end=None) -> DataFrame:
    """The board of every station at every whole second in [start, end].

    A record logged at t with window start w is on the boards at the whole
    seconds w, w + 1 and w + 2 that are not before t, so each record is
    copied at most three times and one grouping answers every second at
    once.  With no bounds, every second of the log is replayed.
    """
    d = named
    if start is not None:
        d = d.where(F.col("ingest_ts") >= ts_lit(to_micros(start) - LOOKBACK_US))
    if end is not None:
        d = d.where(F.col("ingest_ts") <= ts_lit(to_micros(end)))
    w_us = F.unix_micros(floor_seconds("ingest_ts", 1))
    ticks = F.array(*[w_us + F.lit(k * SECOND_US) for k in range(3)])
    e = d.withColumn("_as_of_us", F.explode(ticks)).where(
        F.col("_as_of_us") >= F.unix_micros("ingest_ts"))
    if start is not None:
        e = e.where(F.col("_as_of_us") >= F.lit(to_micros(start)))
    if end is not None:
        e = e.where(F.col("_as_of_us") <= F.lit(to_micros(end)))
    e = e.withColumn("as_of", F.timestamp_micros("_as_of_us"))
    return _latest_per(e, ["as_of", "station_id", "vehicle_id"], ["as_of", "station_id"]).select(
        "as_of", "station_id", "vehicle_id", "station_name", "ms_until_arrival")
