"""Continuous versions of the jobs, on Structured Streaming.

Each job reads its logs from the earliest record, keeps its progress in a
checkpoint folder and writes through an exactly-once sink (see ``sinks``),
so it can be stopped and restarted at any point, or lose executors, without
losing or repeating records.  The operators are the batch ones; only
deduplication and state bounds differ:

* redelivered copies repeat their log time, so they are dropped with
  ``dropDuplicates([key, log time])`` under a watermark on that time, and
  the deduplication state only spans the watermark delay;
* the ping/arrival join keeps both sides for the lateness allowance only;
* running aggregates (routes, model, positions) keep one row of state per
  key, which grows with the network and the fleet, not with time.

The functions start queries; ``run`` variants run until the input available
at start has been processed (``availableNow``) and return the result table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.geo import geohash_text
from ..functions.ids import register_sql_functions
from ..functions.timefn import floor_seconds, millis_between
from ..operators import fence_sql, geofence, model, routes
from ..operators.model import CELL_KEY, GEOHASH_PRECISION, with_cell
from ..operators.sequence import int_div, running_max
from ..session import new_run_dir
from ..sources import eta, fence, pings, stations
from ..sources.logs import read_log, read_log_stream
from . import sinks

# How long record ids are remembered to drop redelivered copies.  A record later
# than this is lost, so it is far above any delay with which files land.
DEDUPE_DELAY = "60 days"
ARRIVAL_WINDOW = "1 hour"
BOARD_KEEP_SECONDS = 5


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output tables and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> StreamPaths:
        return cls(new_run_dir(spark, label))


def _run(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def station_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station versions as a lookup table, from the files that are there when the stream starts."""
    return stations.station_history(stations.decode_station_log(read_log(spark, base_dir, "station_log")))


# ------------------------------------------------------------------- copies

def log_copy(spark: SparkSession, source_dir: str, paths: StreamPaths, log: str = "eta_feed",
             key: str = "eta_offset", max_files_per_trigger: int | None = None,
             available_now: bool = True) -> StreamingQuery:
    """Follow a log from its earliest record into a table, each record once."""
    s = read_log_stream(spark, source_dir, log, max_files_per_trigger)
    s = s.withWatermark("ingest_ts", DEDUPE_DELAY).dropDuplicates([key, "ingest_ts"])
    return sinks.start_append(s, paths.table(log), paths.checkpoint(f"copy_{log}"),
                              available_now=available_now)


# ------------------------------------------------------------------- geofence

def clean_ping_stream(spark: SparkSession, source_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_log_stream(spark, source_dir, "pings", max_files_per_trigger)
    return (pings.usable_pings(s).withWatermark("ingest_ts", DEDUPE_DELAY)
            .dropDuplicates(["ping_id", "ingest_ts"]))


def ping_ingest_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> list[StreamingQuery]:
    """Land clean pings partitioned by UTC day, and unusable pings with a reason.

    Both outputs go through checkpointed file sinks, so the job resumes
    after a stop without losing or repeating rows.
    """
    clean = clean_ping_stream(spark, source_dir, max_files_per_trigger)
    w = (clean.writeStream.format("parquet").option("path", paths.table("clean_pings"))
         .option("checkpointLocation", paths.checkpoint("clean_pings")).partitionBy("day")
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    raw = read_log_stream(spark, source_dir, "pings", max_files_per_trigger)
    bad = (raw.withColumn("reason", pings.ping_problem()).where(F.col("reason").isNotNull())
           .withWatermark("ingest_ts", DEDUPE_DELAY).dropDuplicates(["ping_id", "ingest_ts"]))
    return [w.start(), sinks.start_append(bad, paths.table("ping_quarantine"),
                                          paths.checkpoint("ping_quarantine"), available_now=available_now)]


def geofence_hits_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append hits for each new ping, with the station versions as a lookup."""
    clean = clean_ping_stream(spark, source_dir, max_files_per_trigger)
    hits = geofence.geofence_hits(clean, station_versions(spark, source_dir))
    return sinks.start_append(hits, paths.table("hits"), paths.checkpoint("hits"),
                              available_now=available_now)


# ------------------------------------------------------------------- samples

def travel_samples_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          lateness: str = ARRIVAL_WINDOW, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Join the ping stream with the hit stream (written by the geofence job) within an hour.

    Both sides carry a watermark of ``lateness`` on ``moment``, which bounds
    the join state; pairs involving records later than that may be missed.
    The hour itself does not depend on it.
    """
    s = read_log_stream(spark, source_dir, "pings", max_files_per_trigger)
    p = (pings.usable_pings(s).withWatermark("moment", lateness)
         .dropDuplicates(["ping_id", "moment"])
         .select("ping_id", "vehicle_id", "route", "name", "lat", "lon", "moment"))
    hits_schema = spark.read.parquet(paths.table("hits")).schema
    a = (spark.readStream.schema(hits_schema).parquet(paths.table("hits"))
         .select(F.col("vehicle_id").alias("a_vehicle_id"),
                 F.col("ping_id").alias("arrival_ping_id"), "station_id",
                 F.col("moment").alias("arrival_ts"))
         .withWatermark("arrival_ts", lateness))
    cond = ((p["vehicle_id"] == a["a_vehicle_id"]) & (a["arrival_ts"] >= p["moment"])
            & (a["arrival_ts"] <= p["moment"] + F.expr(f"INTERVAL {ARRIVAL_WINDOW}")))
    j = p.join(a, cond, "inner").select(
        "ping_id", "arrival_ping_id", "station_id", "vehicle_id", "route", "name", "lat", "lon",
        "arrival_ts", millis_between("moment", "arrival_ts").alias("togo_ms"))
    return sinks.start_append(j, paths.table("samples"), paths.checkpoint("samples"),
                              available_now=available_now)


# ------------------------------------------------------------ running state

def routes_stream(spark: SparkSession, paths: StreamPaths,
                  available_now: bool = True) -> StreamingQuery:
    """Each route's station set and hit count, republished when it changes."""
    hits_schema = spark.read.parquet(paths.table("hits")).schema
    h = spark.readStream.schema(hits_schema).parquet(paths.table("hits"))
    agg = h.groupBy("route").agg(F.collect_set("station_id").alias("stations"),
                                 F.count(F.lit(1)).alias("n_hits"))

    def shape(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.select("route", F.array_sort("stations").alias("stations"), "n_hits")

    return sinks.start_changelog(agg, paths.table("routes"), paths.checkpoint("routes"), shape,
                                 available_now=available_now)


def model_stream(spark: SparkSession, paths: StreamPaths, precision: int = GEOHASH_PRECISION,
                 available_now: bool = True) -> StreamingQuery:
    """The model's running count, sum and mean per key, publishing updated keys each batch."""
    schema = spark.read.parquet(paths.table("samples")).schema
    s = spark.readStream.schema(schema).parquet(paths.table("samples"))
    agg = with_cell(s, precision).groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("togo_ms").alias("sum_ms"),
        F.max_by(F.struct("name", "lat", "lon"),
                 F.struct("arrival_ts", "arrival_ping_id", "ping_id")).alias("_last"))

    def publish(batch: DataFrame, _batch_id: int) -> DataFrame:
        out = (batch.withColumn("geohash", geohash_text("cell", precision))
               .withColumn("avg_ms", int_div("sum_ms", "n")))
        return (out.where(F.col("avg_ms") >= 0)
                .select(*model.MODEL_KEY, "n", "sum_ms", "avg_ms", "_last.name", "_last.lat", "_last.lon"))

    return sinks.start_changelog(agg, paths.table("model"), paths.checkpoint("model"), publish,
                                 available_now=available_now)


def vehicle_positions_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Upsert each vehicle's latest position; a late ping never replaces a later one."""
    s = read_log_stream(spark, source_dir, "pings", max_files_per_trigger)
    agg = pings.usable_pings(s).groupBy("vehicle_id").agg(F.max_by(
        F.struct("route", "lat", "lon", "moment", "ping_id"), F.struct("moment", "ping_id")).alias("p"))

    def shape(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.select("vehicle_id", "p.route", "p.lat", "p.lon", "p.moment", "p.ping_id")

    return sinks.start_changelog(agg, paths.table("positions"), paths.checkpoint("positions"),
                                 shape, available_now=available_now)


# ------------------------------------------------------------------ SQL

def fence_sql_streams(spark: SparkSession, source_dir: str, paths: StreamPaths,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Both notification statements as SQL over one streaming view, into two keyed tables.

    The observations table also keeps each record's log time, which the
    streaming deduplication needs; readers select the statement's columns.
    """
    register_sql_functions(spark)
    raw = (read_log_stream(spark, source_dir, "fence_events", max_files_per_trigger)
           .withWatermark("ingest_ts", DEDUPE_DELAY).dropDuplicates(["event_offset", "ingest_ts"]))
    decoded = fence.decode_fence_events(raw, distinct=False)
    view = "fence_notifications_live"
    decoded.createOrReplaceTempView(view)
    arrivals = spark.sql(fence_sql.ARRIVALS_STATEMENT.format(source=view))
    observations = spark.sql(fence_sql.ROUTE_OBSERVATIONS_STATEMENT.format(source=view)
                             .replace("time AS moment", "time AS moment, ingest_ts"))
    return [
        sinks.start_append(arrivals, paths.table("arrivals"), paths.checkpoint("arrivals"),
                           available_now=available_now),
        sinks.start_append(observations, paths.table("route_observations"),
                           paths.checkpoint("route_observations"), available_now=available_now),
    ]


# ------------------------------------------------------------------ boards

def _carried_stream_time(spark: SparkSession, progress: str, batch_id: int):
    prev = sinks.read_changelog(spark, progress)
    if prev is None:
        return None
    row = prev.where(F.col("batch_id") < batch_id).agg(F.max("stream_time")).first()
    return row[0] if row else None


def station_windows_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """One-second station windows, ignoring records too late for the five-second store.

    Stream time before a record is the latest log time of the records before
    it in log order, carried from batch to batch in a small progress table.
    A record whose window started five seconds or more before that is
    dropped.  Each batch writes its per-(station, window, vehicle) latest
    estimates; since "latest" is a maximum, the table's current state is the
    maximum over those partial rows, whatever the batch boundaries.
    """
    versions = station_versions(spark, source_dir)
    raw = read_log_stream(spark, source_dir, "eta_feed", max_files_per_trigger)
    progress = paths.table("board_progress")
    keep_us = BOARD_KEEP_SECONDS * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        from ..operators.board import named_predictions
        named = named_predictions(eta.decode_eta_feed(batch, distinct=False), versions)
        carried = _carried_stream_time(spark, progress, batch_id)
        carry_col = F.lit(carried).cast("timestamp") if carried is not None else None
        named = named.withColumn("_bucket", F.floor(F.col("eta_offset") / F.lit(1_000_000)).cast("long"))
        timed = running_max(named, "_bucket", ["eta_offset"], "ingest_ts", "_stream_time",
                            carry_in=carry_col)
        ws = floor_seconds("ingest_ts", 1)
        kept = timed.withColumn("window_start", ws).where(
            F.col("_stream_time").isNull()
            | (F.unix_micros("window_start") + F.lit(keep_us) > F.unix_micros("_stream_time")))
        partial = kept.groupBy("station_id", "window_start", "vehicle_id").agg(F.max_by(
            F.struct("togo_ms", "station_name", "ingest_ts", "eta_offset"),
            F.struct("ingest_ts", "eta_offset")).alias("r"))
        sinks.write_changelog_batch(partial, paths.table("board_windows"), batch_id)
        seen = named.agg(F.max("ingest_ts").alias("stream_time"))
        if carried is not None:
            seen = seen.select(F.greatest("stream_time", F.lit(carried).cast("timestamp")).alias("stream_time"))
        sinks.write_changelog_batch(seen, progress, batch_id)

    w = (raw.writeStream.foreachBatch(process)
         .option("checkpointLocation", paths.checkpoint("board_windows")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def board_windows_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current windows from the partial rows written by :func:`station_windows_stream`."""
    from pyspark.sql import Window
    parts = spark.read.parquet(paths.table("board_windows"))
    per = parts.groupBy("station_id", "window_start", "vehicle_id").agg(
        F.max_by(F.col("r"), F.struct("r.ingest_ts", "r.eta_offset")).alias("r"))
    w = Window.partitionBy("station_id", "window_start")
    name = F.max_by(F.col("r.station_name"), F.struct("r.ingest_ts", "r.eta_offset")).over(w)
    return per.select("station_id", "window_start", "vehicle_id",
                      (F.col("window_start") + F.expr("INTERVAL 1 SECOND")).alias("window_end"),
                      name.alias("station_name"), F.col("r.togo_ms").alias("ms_until_arrival"))


# ------------------------------------------------------------- predictions

def predict_arrivals_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Predict for each incoming ping from the hit log and the model as they stand now.

    Each micro-batch fans its pings out to the stations their routes are
    known to serve (from the hits written so far) and looks each candidate
    up in the model's current state; later model updates do not change the
    predictions already written.
    """
    raw = read_log_stream(spark, source_dir, "pings", max_files_per_trigger)
    out = paths.table("predictions")

    def process(batch: DataFrame, batch_id: int) -> None:
        clean = pings.usable_pings(batch).dropDuplicates(["ping_id"])
        hits = spark.read.parquet(paths.table("hits"))
        cand = routes.prediction_candidates(clean, hits)
        current = sinks.current_rows(spark.read.parquet(paths.table("model")), model.MODEL_KEY)
        c = with_cell(cand).withColumn("geohash", geohash_text("cell"))
        pred = c.join(current.select(*model.MODEL_KEY, F.col("avg_ms").alias("togo_ms")),
                      model.MODEL_KEY, "inner").select(
            "ping_id", "station_id", "vehicle_id", "route", "name", "moment", "togo_ms")
        sinks.write_changelog_batch(pred, out, batch_id)

    w = (raw.writeStream.foreachBatch(process)
         .option("checkpointLocation", paths.checkpoint("predictions")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
