"""Batch jobs over stored history, one function per report or dataset.

Each function takes a session and the folder holding the fleet's logs and
returns the result as a DataFrame, without running it.  Parameters default
to the values the live system uses (50 m fence, one-hour arrival window,
one-day route window, 7-character cells, one-second board windows with a
two-second lookback).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import with_geohash
from ..functions.timefn import millis_between
from ..operators import board, encode, fence_sql, geofence, model, monitoring, predict, reports, routes
from ..operators import samples as samples_op
from ..session import bounded_broadcast
from ..sources import stations
from ..sources.pings import PING_COLUMNS
from .fleet import Fleet

HOUR_US = 3_600_000_000

# ---------------------------------------------------------------- stations

def current_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each present station's latest valid state."""
    return stations.current_stations(Fleet(spark, base_dir).station_records)


def station_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station version with its validity interval."""
    return Fleet(spark, base_dir).station_versions.select(
        "seq", "station_id", "name", "lat", "lon", "valid_from", "valid_to")


def station_key_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station records whose payload names another station than their key."""
    return stations.station_key_mismatches(Fleet(spark, base_dir).station_records)


# ------------------------------------------------------------------- pings

def ping_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean pings, one row per ping_id, with their UTC day."""
    return Fleet(spark, base_dir).clean_pings.select(*PING_COLUMNS, "day")


def vehicle_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest position of each vehicle, by (moment, ping_id)."""
    clean = Fleet(spark, base_dir).clean_pings
    last = clean.groupBy("vehicle_id").agg(F.max_by(
        F.struct("route", "lat", "lon", "moment", "ping_id"), F.struct("moment", "ping_id")).alias("p"))
    return last.select("vehicle_id", "p.route", "p.lat", "p.lon", "p.moment", "p.ping_id")


def duplicate_ping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.duplicate_ping_report(Fleet(spark, base_dir).log("pings"))


def late_pings(spark: SparkSession, base_dir: str, lateness_us: int = HOUR_US) -> DataFrame:
    return monitoring.late_pings(Fleet(spark, base_dir).log("pings"), lateness_us)


def ingest_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.ingest_lag_quantiles(Fleet(spark, base_dir).log("pings"))


def geohash_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean ping's 7-character geohash cell."""
    clean = Fleet(spark, base_dir).clean_pings
    return with_geohash(clean.select("ping_id", "lat", "lon"), "lat", "lon", "geohash", 7)


# ---------------------------------------------------------------- geofence

def geofence_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).hits


def geofence_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return geofence.geofence_exits(f.clean_pings, f.hits)


def station_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return geofence.station_visits(f.clean_pings, f.hits)


def route_headways(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return monitoring.route_headways(geofence.station_visits(f.clean_pings, f.hits))


def arrivals_per_station_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.arrivals_per_station_hour(Fleet(spark, base_dir).hits)


def distinct_vehicles_per_station_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.distinct_vehicles_per_station_day(Fleet(spark, base_dir).hits)


def fence_notifications_encode(spark: SparkSession, base_dir: str,
                               hook: str = encode.DEFAULT_HOOK) -> DataFrame:
    """Hits and exits published as geofence notifications."""
    f = Fleet(spark, base_dir)
    hits = f.hits_with_positions
    runs = geofence.station_runs(f.clean_pings, f.hits)
    exits = runs.where(F.col("next_ping_id").isNotNull()).select(
        F.col("next_ping_id").alias("ping_id"), "station_id", "last_ping_id")
    station_pos = hits.select(F.col("ping_id").alias("last_ping_id"), "station_id", "s_lat", "s_lon")
    ping_pos = f.clean_pings.select("ping_id", "vehicle_id", "route", "moment", "lat", "lon")
    faraway = exits.join(station_pos, ["last_ping_id", "station_id"]).join(ping_pos, "ping_id")
    return encode.fence_notifications_encode(hits, faraway, hook)


# ------------------------------------------------------- fence notifications

def fence_event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).fence_decoded


def nearby_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return fence_sql.nearby_filter(Fleet(spark, base_dir).fence_decoded)


def parse_station_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return fence_sql.parse_station_id(Fleet(spark, base_dir).fence_decoded)


def station_id_sql_function(spark: SparkSession, base_dir: str) -> DataFrame:
    return fence_sql.station_ids_through_sql(Fleet(spark, base_dir).fence_decoded)


def ksql_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fence_sql.arrivals_from_notifications(Fleet(spark, base_dir).fence_decoded)


def ksql_route_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return fence_sql.route_observations(Fleet(spark, base_dir).fence_decoded)


def arrivals_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.arrivals_encode(ksql_arrivals(spark, base_dir))


def learn_routes_from_fence_log(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = ksql_route_observations(spark, base_dir)
    return obs.groupBy("route").agg(F.array_sort(F.collect_set("station_id")).alias("stations"),
                                    F.count(F.lit(1)).alias("n_obs"))


def travel_samples_from_fence_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples whose arrivals come from the notification log rather than the geofence join."""
    f = Fleet(spark, base_dir)
    arr = ksql_arrivals(spark, base_dir).where(F.col("moment").isNotNull()).select(
        "vehicle_id", "event_offset", "station_id", F.col("moment").alias("arrival_ts"))
    pairs = samples_op.forward_interval_join(
        f.clean_pings.select("ping_id", "vehicle_id", "route", "name", "lat", "lon", "moment"),
        arr, "vehicle_id", "moment", "arrival_ts", HOUR_US)
    return pairs.select("ping_id", "event_offset", "station_id", "vehicle_id", "route", "name",
                        "lat", "lon", "arrival_ts",
                        millis_between("moment", "arrival_ts").alias("togo_ms"))


# ------------------------------------------------------------------ routes

def learn_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.learn_routes(Fleet(spark, base_dir).hits)


def route_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_changelog(Fleet(spark, base_dir).hits)


def latest_hit_time(spark: SparkSession, base_dir: str):
    """The latest hit's moment: "now" for reports that need a time and get none."""
    return Fleet(spark, base_dir).hits.agg(F.unix_micros(F.max("moment"))).first()[0]


def active_routes_at(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    if as_of is None:
        as_of = latest_hit_time(spark, base_dir)
    return routes.active_routes_at(Fleet(spark, base_dir).hits, as_of)


def prediction_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).candidates


def prediction_candidates_all_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return routes.prediction_candidates_all_versions(f.clean_pings, f.hits)


def candidates_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.candidates_encode(Fleet(spark, base_dir).candidates)


# ------------------------------------------------------------------ model

def travel_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).samples


def travel_samples_ingest_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return samples_op.travel_samples_ingest_clock(f.clean_pings, f.hits)


def samples_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.samples_encode(Fleet(spark, base_dir).samples)


def learn_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return model.learn_travel_times(f.sample_totals, f.clean_pings)


def learn_travel_times_last_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return model.learn_travel_times_last_sample(f.sample_totals, f.clean_pings)


def learn_travel_times_ingest_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    pings = model.with_cell(f.clean_pings.select("ping_id", "vehicle_id", "route", "lat", "lon", "moment", "ingest_ts"))
    return model.learn_travel_times_ingest_clock(samples_op.ingest_clock_samples_by_day(pings, f.hits))


def _model_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return model.model_changelog(model.arrival_totals(f.samples_by_day), days=model.arrival_sums(f.samples_by_day))


def model_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model_versions(spark, base_dir).drop("day")


def model_changelog_coalesced(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.coalesce_updates(_model_versions(spark, base_dir), 1)


def model_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.model_encode(model_changelog(spark, base_dir))


# -------------------------------------------------------------- prediction

def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    pings = model.with_cell(f.clean_pings.drop("day", "ingest_ts"))
    return predict.predict_arrivals(
        routes.candidates_by_day(pings, f.hits), model.arrival_sums(f.samples_by_day, "arrival_ts"),
        days=model.arrival_sums(f.samples_by_day))


def predict_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _predictions(spark, base_dir).drop("day")


def predict_arrivals_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return predict.predict_arrivals_snapshot(f.candidates, bounded_broadcast(f.travel_times))


def model_coverage_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return predict.model_coverage_by_route(f.candidates, predict_arrivals(spark, base_dir))


def eta_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return predict.eta_accuracy(_predictions(spark, base_dir), samples_op.hits_by_asking_route(f.clean_pings, f.hits))


def prediction_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.prediction_encode(predict_arrivals(spark, base_dir))


# ------------------------------------------------------------------ boards

def eta_feed_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).eta_decoded()


def named_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return board.named_predictions(f.eta_decoded(), f.station_versions)


def station_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return board.station_windows(named_predictions(spark, base_dir))


def board_now(spark: SparkSession, base_dir: str):
    """Default board request: the latest named estimate's log time (epoch
    microseconds) and station."""
    row = named_predictions(spark, base_dir).agg(
        F.max_by(F.struct(F.unix_micros("ingest_ts").alias("us"), "station_id"),
                 F.struct("ingest_ts", "eta_offset"))).first()[0]
    return row["us"], row["station_id"]


def _named_for_board(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    f = Fleet(spark, base_dir)
    lo, hi = board.board_time_range(as_of)
    return board.named_predictions(f.eta_decoded(lo, hi), f.station_versions)


def station_board(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    if as_of is None:
        as_of, _ = board_now(spark, base_dir)
    return board.station_board(_named_for_board(spark, base_dir, as_of), as_of)


def station_board_lists(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return board.station_board_lists(station_board(spark, base_dir, as_of))


def station_board_for_station(spark: SparkSession, base_dir: str, station_id: int | None = None,
                              as_of=None) -> DataFrame:
    if as_of is None or station_id is None:
        now, station = board_now(spark, base_dir)
        as_of = now if as_of is None else as_of
        station_id = station if station_id is None else station_id
    return board.station_board_for_station(station_board(spark, base_dir, as_of), station_id)


def station_board_json(spark: SparkSession, base_dir: str, station_id: int | None = None,
                       as_of=None) -> DataFrame:
    return board.station_board_json(station_board_for_station(spark, base_dir, station_id, as_of))


def station_window_fetch(spark: SparkSession, base_dir: str, station_id: int | None = None,
                         as_of=None) -> DataFrame:
    if as_of is None or station_id is None:
        now, station = board_now(spark, base_dir)
        as_of = now if as_of is None else as_of
        station_id = station if station_id is None else station_id
    return board.station_window_fetch(_named_for_board(spark, base_dir, as_of), station_id, as_of)


def board_replay(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Every station's board at every whole second in [start, end]; the whole log by default."""
    return board.board_replay(named_predictions(spark, base_dir), start, end)


# ----------------------------------------------------------------- reports

def published_eta_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict.published_eta_accuracy(named_predictions(spark, base_dir), Fleet(spark, base_dir).hits)


def station_leg_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.station_leg_times(station_visits(spark, base_dir))


def visit_dwell_by_station_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.visit_dwell_by_station_hour(station_visits(spark, base_dir))


def model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.model_drift(_model_versions(spark, base_dir))


def late_fence_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_fence_notifications(Fleet(spark, base_dir).fence_decoded)
