"""Each batch job against its reference SQL on the small tables and the odd tables."""

from __future__ import annotations

import pytest

from arrivalcast.plans import batch
from arrivalcast.plans import reference_sql as ref
from compare import assert_same_rows

# Job name -> reference statement.
CASES = {
    "station_leg_times": ref.STATION_LEG_TIMES_SQL,
    "visit_dwell_by_station_hour": ref.VISIT_DWELL_BY_STATION_HOUR_SQL,
    "model_drift": ref.MODEL_DRIFT_SQL,
    "late_fence_notifications": ref.LATE_FENCE_NOTIFICATIONS_SQL,
    "current_stations": ref.CURRENT_STATIONS_SQL,
    "station_history": ref.STATION_HISTORY_SQL,
    "station_key_mismatches": ref.STATION_KEY_MISMATCHES_SQL,
    "ping_ingest": ref.PING_INGEST_SQL,
    "vehicle_positions": ref.VEHICLE_POSITIONS_SQL,
    "duplicate_ping_report": ref.DUPLICATE_PING_REPORT_SQL,
    "late_pings": ref.LATE_PINGS_SQL,
    "geohash_cells": ref.GEOHASH_CELLS_SQL,
    "geofence_hits": ref.GEOFENCE_HITS_SQL,
    "arrivals_per_station_hour": ref.ARRIVALS_PER_STATION_HOUR_SQL,
    "station_visits": ref.STATION_VISITS_SQL,
    "geofence_exits": ref.GEOFENCE_EXITS_SQL,
    "route_headways": ref.ROUTE_HEADWAYS_SQL,
    "learn_routes": ref.LEARN_ROUTES_SQL,
    "route_changelog": ref.ROUTE_CHANGELOG_SQL,
    "travel_samples": ref.TRAVEL_SAMPLES_SQL,
    "learn_travel_times": ref.LEARN_TRAVEL_TIMES_SQL,
    "learn_travel_times_last_sample": ref.LEARN_TRAVEL_TIMES_LAST_SAMPLE_SQL,
    "model_changelog": ref.MODEL_CHANGELOG_SQL,
    "prediction_candidates": ref.PREDICTION_CANDIDATES_SQL,
    "predict_arrivals": ref.PREDICT_ARRIVALS_SQL,
    "predict_arrivals_snapshot": ref.PREDICT_ARRIVALS_SNAPSHOT_SQL,
    "eta_accuracy": ref.ETA_ACCURACY_SQL,
    "published_eta_accuracy": ref.PUBLISHED_ETA_ACCURACY_SQL,
    "model_coverage_by_route": ref.MODEL_COVERAGE_BY_ROUTE_SQL,
    "eta_feed_decode": ref.ETA_FEED_DECODE_SQL,
    "named_predictions": ref.NAMED_PREDICTIONS_SQL,
    "station_windows": ref.STATION_WINDOWS_SQL,
    "board_replay": ref.BOARD_REPLAY_SQL,
    "station_board": ref.STATION_BOARD_SQL,
    "nearby_filter": ref.NEARBY_FILTER_SQL,
    "parse_station_id": ref.PARSE_STATION_ID_SQL,
    "ksql_arrivals": ref.KSQL_ARRIVALS_SQL,
    "ksql_route_observations": ref.KSQL_ROUTE_OBSERVATIONS_SQL,
    "learn_routes_from_fence_log": ref.LEARN_ROUTES_FROM_FENCE_LOG_SQL,
    "travel_samples_from_fence_log": ref.TRAVEL_SAMPLES_FROM_FENCE_LOG_SQL,
    "travel_samples_ingest_clock": ref.TRAVEL_SAMPLES_INGEST_CLOCK_SQL,
    "model_changelog_coalesced": ref.MODEL_CHANGELOG_COALESCED_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    assert_same_rows(getattr(batch, name)(spark, sf_small), sf_small, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(batch, name)(spark, odd_dir), odd_dir, CASES[name])


def test_all_route_versions_cover_exactly_the_candidates(spark, sf_small):
    every = batch.prediction_candidates_all_versions(spark, sf_small).select("ping_id", "station_id")
    latest = batch.prediction_candidates(spark, sf_small).select("ping_id", "station_id")
    assert every.distinct().exceptAll(latest).count() == 0
    assert latest.exceptAll(every.distinct()).count() == 0
    assert every.count() >= latest.count() > 0
