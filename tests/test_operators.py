"""Operators on small hand-built inputs, including boundary and malformed rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arrivalcast.functions import geohash, haversine_m, millis_between, parse_int32, with_geohash
from arrivalcast.operators import board, geofence, model, samples, sequence
from arrivalcast.schemas import ETA_FEED, FENCE_EVENTS, PINGS, STATION_LOG
from arrivalcast.sources import eta, fence, pings, stations

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(ms: float) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def station_log(spark, rows):
    """rows: (station_id, payload dict or None or raw text, seconds after T0, seq)."""
    out = []
    for sid, payload, secs, seq in rows:
        text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        out.append((sid, text, T0 - dt.timedelta(days=1) + dt.timedelta(seconds=secs), seq))
    return spark.createDataFrame(out, STATION_LOG)


def versions(spark, rows):
    return stations.station_history(stations.decode_station_log(station_log(spark, rows)))


def ping_rows(spark, rows):
    """rows: (ping_id, vehicle, route, ms after T0, lat, lon)."""
    return spark.createDataFrame(
        [(pid, v, r, "R" if r is not None else None, at(ms), lat, lon, at(ms)) for pid, v, r, ms, lat, lon in rows],
        PINGS)


def test_geohash_examples(spark):
    df = spark.createDataFrame([(33.05, -115.05), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0),
                                (33.01, -115.01), (None, 1.0)], "lat double, lon double")
    expected = ["9myhjbx", "s000000", "zzzzzzz", "0000000", "9my5yck", None]
    assert [r[0] for r in df.select(geohash("lat", "lon")).collect()] == expected
    assert [r.geohash for r in with_geohash(df).collect()] == expected


def test_geohash_equals_bisection(spark):
    import random
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"

    def bisect(lat, lon, n=7):
        lo = [-90.0, 90.0]
        ln = [-180.0, 180.0]
        bits = []
        for i in range(5 * n):
            rng, v = (ln, lon) if i % 2 == 0 else (lo, lat)
            mid = (rng[0] + rng[1]) / 2
            if v >= mid:
                bits.append(1)
                rng[0] = mid
            else:
                bits.append(0)
                rng[1] = mid
        return "".join(alphabet[int("".join(map(str, bits[k:k + 5])), 2)] for k in range(0, 5 * n, 5))

    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.geohash for r in with_geohash(df).collect()]
    assert got == [bisect(a, b) for a, b in pts]


def test_strict_station_ids(spark):
    texts = ["1", "2", "-10", "+7", " 1", "1.5", "JV", "", "2147483648", "-2147483648", "１２"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int32("t")).collect()]
    assert got == [1, 2, -10, 7, None, None, None, None, None, -2147483648, None]


def test_millis_truncate_toward_zero(spark):
    a = T0 + dt.timedelta(microseconds=900)
    b = T0 + dt.timedelta(microseconds=1100)
    df = spark.createDataFrame([(a, b), (b, a), (T0, T0 + dt.timedelta(microseconds=2999))], "s timestamp, e timestamp")
    assert [r[0] for r in df.select(millis_between("s", "e")).collect()] == [0, 0, 2]


def test_fence_radius_is_inclusive_and_works_across_the_date_line(spark):
    st = versions(spark, [(1, {"id": 1, "name": "A", "lat": 33.01, "lon": -115.01}, 0, 1),
                          (2, {"id": 2, "name": "B", "lat": 0.0, "lon": 179.9999}, 0, 2)])
    p = ping_rows(spark, [(10, "v", 1, 0, 33.0104, -115.01), (11, "v", 1, 1000, 33.0105, -115.01),
                          (12, "w", 1, 0, 0.0, -179.9999)])
    hits = {(r.ping_id, r.station_id): r.meters for r in geofence.geofence_hits(p, st).collect()}
    assert set(hits) == {(10, 1), (12, 2)}
    assert hits[(10, 1)] == pytest.approx(44.48, abs=0.01)
    assert hits[(12, 2)] == pytest.approx(22.24, abs=0.01)


def test_grid_join_equals_cross_join(spark):
    import random
    rnd = random.Random(3)
    st_rows = [(i, {"id": i, "name": f"S{i}", "lat": 45.7 + rnd.uniform(0, 0.01),
                    "lon": 4.8 + rnd.uniform(0, 0.01)}, 0, i) for i in range(1, 30)]
    st = versions(spark, st_rows)
    p = ping_rows(spark, [(k, f"v{k % 5}", 1, k * 1000, 45.7 + rnd.uniform(0, 0.01),
                           4.8 + rnd.uniform(0, 0.01)) for k in range(400)])
    grid = {(r.ping_id, r.station_id) for r in geofence.geofence_hits(p, st).collect()}
    brute = p.crossJoin(st.select("station_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")))
    brute = brute.where(haversine_m("lat", "lon", "s_lat", "s_lon") <= 50.0)
    assert grid == {(r.ping_id, r.station_id) for r in brute.collect()}
    assert grid


def test_station_versions_deletes_and_key_mismatch(spark):
    log = station_log(spark, [
        (1, {"id": 1, "name": "Old", "lat": 1.0, "lon": 1.0}, 0, 1),
        (1, {"id": 1, "name": "New ", "lat": "1.5", "lon": 1.0}, 10, 2),
        (2, {"id": 2, "name": "Gone", "lat": 2.0, "lon": 2.0}, 0, 3),
        (2, None, 20, 4),
        (3, {"id": 4, "name": "Wrong key", "lat": 3.0, "lon": 3.0}, 0, 5),
        (5, '{"id": 5, "name": "Trunc', 0, 6),
        (5, {"id": 5, "name": "Fixed", "lat": 5.0, "lon": 5.0}, 5, 7),
        (5, {"id": 5, "name": "Fixed", "lat": 5.0, "lon": 5.0}, 5, 7),
    ])
    dec = stations.decode_station_log(log)
    current = {r.station_id: (r.name, r.lat) for r in stations.current_stations(dec).collect()}
    assert current == {1: ("New ", 1.5), 5: ("Fixed", 5.0)}
    mism = [(r.seq, r.payload_id) for r in stations.station_key_mismatches(dec).collect()]
    assert mism == [(5, 4)]
    hist = {r.seq: r.valid_to for r in stations.station_history(dec).collect()}
    assert set(hist) == {1, 2, 3, 7}
    assert hist[3] is not None and hist[2] is None


def three_trips(spark):
    """Route 66: vehicles a and b pass O, S0 and S1; c is seen once at O."""
    base = 1000.0
    st = versions(spark, [(0, {"id": 0, "name": "S0", "lat": 33.01, "lon": -115.01}, 0, 1),
                          (1, {"id": 1, "name": "S1", "lat": 33.02, "lon": -115.02}, 0, 2)])
    rows = [(1, "a", 66, base, 33.00, -115.00), (2, "a", 66, base + 30000, 33.01, -115.01),
            (3, "a", 66, base + 70000, 33.02, -115.02),
            (4, "b", 66, base + 100000, 33.00, -115.00), (5, "b", 66, base + 141001, 33.01, -115.01),
            (6, "b", 66, base + 200000, 33.02, -115.02), (7, "c", 66, base + 300000, 33.00, -115.00)]
    clean = pings.clean_pings(ping_rows(spark, rows))
    return clean, st


def test_interval_join_bounds_are_inclusive(spark):
    clean = pings.clean_pings(ping_rows(spark, [(1, "v", 1, 3_600_000.0, 10.0, 10.0)]))
    hour = 3_600_000
    hits = spark.createDataFrame(
        [(10 + i, "v", 1, at(3_600_000.0 + d), 7, 0.0) for i, d in enumerate([-1, 0, hour, hour + 1])],
        "ping_id long, vehicle_id string, route int, moment timestamp, station_id int, meters double")
    got = sorted(r.togo_ms for r in samples.travel_samples(clean, hits).collect())
    assert got == [0, hour]


def test_negative_means_are_withheld_but_count(spark):
    rows = [(1, 2, 7, "v", 1, "R", 10.0, 10.0, at(1000), 10), (3, 4, 7, "v", 1, "R", 10.0, 10.0, at(2000), -30),
            (5, 6, 8, "v", 1, "R", 10.0, 10.0, at(1000), -1), (7, 8, 8, "v", 1, "R", 10.0, 10.0, at(2000), 0)]
    smp = spark.createDataFrame(rows, "ping_id long, arrival_ping_id long, station_id int, vehicle_id string, "
                                      "route int, name string, lat double, lon double, arrival_ts timestamp, togo_ms long")
    totals = model.sample_totals(smp)
    final = {r.station_id: r.avg_ms for r in model.learn_travel_times(totals, smp).collect()}
    assert final == {8: 0}
    versions_ = sorted((r.station_id, r.avg_ms) for r in model.model_changelog(totals, smp).collect())
    assert versions_ == [(7, 10), (8, 0)]
    last = {r.station_id: r.avg_ms for r in model.learn_travel_times_last_sample(totals, smp).collect()}
    assert last == {7: -30, 8: 0}


def test_board_for_a_station_with_quoted_integers(spark):
    st = versions(spark, [(1, {"id": "1", "name": "home", "lat": 45.7, "lon": 4.8}, 0, 1)])
    t = at(5000)
    feed = spark.createDataFrame([
        (1, "v1", '{ "id": "v1", "route": 12, "name": "ABC-XYZ", "togo": 9050, "_goto": "1" }', t),
        (2, "v2", '{ "id": "v2", "route": 31, "name": "XYZ-ABC", "togo": 9010, "_goto": "1" }', t),
        (3, "v3", '{ "id": "v3", "route": 31, "togo": "12", "_goto": 999999 }', t),
        (4, "bad", '{ "id": "bad", "togo": 5, ', t),
    ], ETA_FEED)
    named = board.named_predictions(eta.decode_eta_feed(feed), st)
    b = board.station_board(named, t)
    one = board.station_board_for_station(b, 1).collect()[0]
    assert one.station_name == "home"
    assert [(e.trainName, e.msUntilArrival) for e in one.expected] == [("v1", 9050), ("v2", 9010)]
    empty = board.station_board_for_station(b, 2).collect()[0]
    assert empty.station_name is None and empty.expected == []
    body = json.loads(board.station_board_json(board.station_board_for_station(b, 2)).collect()[0].body)
    assert body == {"stationName": None, "expected": []}
    later = board.station_board(named, t + dt.timedelta(seconds=2, microseconds=1))
    assert later.count() == 0
    assert eta.eta_quarantine(feed).count() == 1


def test_replay_equals_board_at_each_second(spark):
    st = versions(spark, [(1, {"id": 1, "name": "S", "lat": 1.0, "lon": 1.0}, 0, 1)])
    rows = [(i, f"v{i % 3}", json.dumps({"id": f"v{i % 3}", "togo": 1000 * i, "_goto": 1}),
             at(700 * i)) for i in range(1, 20)]
    named = board.named_predictions(eta.decode_eta_feed(spark.createDataFrame(rows, ETA_FEED)), st)
    replay = board.board_replay(named)
    for s in range(0, 16):
        as_of = T0 + dt.timedelta(seconds=s)
        want = {(r.vehicle_id, r.ms_until_arrival) for r in board.station_board(named, as_of).collect()}
        got = {(r.vehicle_id, r.ms_until_arrival) for r in replay.where(F.col("as_of") == F.lit(as_of)).collect()}
        assert got == want, s


def test_fence_notifications_are_well_formed(spark, sf_small):
    from arrivalcast.plans import batch
    out = batch.fence_notifications_encode(spark, sf_small).collect()
    hits = batch.geofence_hits(spark, sf_small).count()
    exits = batch.geofence_exits(spark, sf_small).count()
    assert len(out) == hits + exits
    for r in out:
        doc = json.loads(r.value)
        assert doc["detect"] == "roam" and doc["id"] == r.msg_key and doc["time"].endswith("Z")
        assert doc["object"]["type"] == "Point" and len(doc["object"]["coordinates"]) == 2
        member = doc[r.kind]
        assert member["id"] == str(r.station_id)
        assert ("meters" in member) == (r.kind == "nearby")
        assert "route" in doc["fields"]


def test_only_whole_json_objects_and_full_times_are_decoded(spark):
    # Deliberately malformed notifications, made up for this test.
    values = ["", '{"id":"v"} trailing', '{"id":"v","nearby":""}', '{"id":"v","time":"12:30"}', "[1]"]
    events = spark.createDataFrame([(i, "k", v, T0) for i, v in enumerate(values)], FENCE_EVENTS)
    rows = {r.event_offset: r for r in fence.decode_fence_events(events).collect()}
    assert set(rows) == {2, 3}
    assert not rows[2].has_nearby and rows[3].time is None
    feed = spark.createDataFrame([(i, "k", v, T0) for i, v in enumerate(values)], ETA_FEED)
    assert eta.decode_eta_feed(feed).count() == 2 and eta.eta_quarantine(feed).count() == 3


def test_integers_end_with_their_last_digit(spark):
    from arrivalcast.functions.ids import parse_int32, register_sql_functions
    register_sql_functions(spark)
    df = spark.createDataFrame([("7",), ("7\n",), ("77\r\n",), ("-12",), ("+3",), ("",)], "t string")
    want = [7, None, None, -12, 3, None]
    assert [r[0] for r in df.select(parse_int32("t")).collect()] == want
    assert [r[0] for r in df.selectExpr("string_to_int(t)").collect()] == want


def test_stages_follow_files_that_land_later(spark, sf_small, tmp_path):
    import shutil

    from arrivalcast.plans import batch
    folder = tmp_path / "logs"
    folder.mkdir()
    shutil.copy(f"{sf_small}/station_log.parquet", folder)
    pings = spark.read.parquet(f"{sf_small}/pings.parquet")
    pings.where("ping_id % 2 = 0").write.parquet(str(folder / "pings.parquet"))
    half = batch.ping_ingest(spark, str(folder)).count()
    pings.where("ping_id % 2 = 1").write.mode("append").parquet(str(folder / "pings.parquet"))
    assert 0 < half < batch.ping_ingest(spark, str(folder)).count() == batch.ping_ingest(spark, sf_small).count()


def test_candidates_leave_pings_unshuffled_by_route(spark, sf_small):
    from arrivalcast.plans import batch

    plan = batch.prediction_candidates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_whole_json_objects_and_plain_decimals_are_accepted(spark):
    good = '{"id": 1, "name": "a]},{", "lat": "45.7", "lon": -7e0}'
    bad = [good + good, good + "}", good + " x}", good + "," + good, good + "] " + good, good + ",0] {}", "[" + good + "]",
           "", "{}", good.replace("45.7", "45.7d"), good.replace("45.7", "NaN")]
    rows = [(1, text, i, i) for i, text in enumerate([good, f" {good}\n", *bad])]
    decoded = stations.decode_station_log(station_log(spark, rows))
    assert sorted(r.seq for r in decoded.where("valid").collect()) == [0, 1]
    feed = spark.createDataFrame([(i, "k", text, at(0)) for i, text in enumerate([good, *bad[:8]])],
                                 "eta_offset long, msg_key string, value string, ingest_ts timestamp")
    assert [r.eta_offset for r in eta.decode_eta_feed(feed).collect()] == [0]
    assert eta.eta_quarantine(feed).count() == 8


def test_samples_are_summed_where_pings_and_arrivals_meet(spark):
    day = 86_400_000.0
    rows = [(1, "v", 1, day - 1_800_000, 10.0, 10.0), (2, "v", 2, day - 900_000, 10.0, 10.0), (3, "v", 2, day + 5, 10.0, 10.0),
            (4, "v", 1, day + 1_200_000, 10.0, 10.0), (5, "w", 1, day - 1_800_000, 10.0, 10.0)]
    clean = pings.clean_pings(ping_rows(spark, rows))
    hits = clean.select("ping_id", "vehicle_id", "route", "moment", F.lit(7).alias("station_id"))
    dealt = samples.travel_samples_by_day(clean.drop("day"), hits)
    plain = samples.travel_samples(clean, hits)
    same = lambda a, b: sorted(map(tuple, a.select(*b.columns).collect())) == sorted(map(tuple, b.collect()))
    assert plain.count() == 11 and same(dealt, plain)
    totals = model.sample_totals(dealt)
    assert same(totals, model.sample_totals(plain))
    versions = model.model_changelog(totals, samples.each_arrival_day(clean))
    assert same(versions, model.model_changelog(model.sample_totals(plain), clean))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("Generate inline")]


def test_rows_dealt_for_sums_have_partitions_of_their_own(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sequence.spread(spark.range(9), "id").rdd.getNumPartitions() > usual
