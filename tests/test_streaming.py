"""Streams equal batch across micro-batch splits and restarts."""

from __future__ import annotations

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from arrivalcast.plans import batch, reference_sql
from arrivalcast.streaming import jobs
from arrivalcast.streaming.jobs import StreamPaths
from compare import assert_same_rows


def split_log(src_dir: str, dst_dir: str, name: str, order: str, parts: int, first: int | None = None):
    """Copy a log as ``parts`` files in log order; with ``first``, only the first files."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    n = table.num_rows
    import os
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    upto = parts if first is None else first
    for i in range(upto):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(table.slice(lo, hi - lo), f"{dst_dir}/{name}.parquet/part-{i:04d}.parquet")


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_log_copy_survives_restarts(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="eta-log-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="eta-copy-"))
    for k in (2, 5, 8):  # more of the log lands between restarts
        split_log(odd_dir, src, "eta_feed", "eta_offset", 8, first=k)
        _run(jobs.log_copy(spark, src, paths, max_files_per_trigger=1))
    out = spark.read.parquet(paths.table("eta_feed")).select("eta_offset", "msg_key", "value", "ingest_ts")
    assert_same_rows(out, odd_dir, reference_sql.LOG_COPY_SQL)


def test_hits_stream_equals_batch_across_restarts(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="pings-log-")
    split_log(odd_dir, src, "station_log", "seq", 1)
    paths = StreamPaths(tempfile.mkdtemp(prefix="hits-stream-"))
    for k in (3, 6):
        split_log(odd_dir, src, "pings", "ping_id", 6, first=k)
        _run(jobs.geofence_hits_stream(spark, src, paths, max_files_per_trigger=2))
    out = spark.read.parquet(paths.table("hits"))
    assert_same_rows(out, odd_dir, reference_sql.GEOFENCE_HITS_SQL)


def test_board_windows_stream_drops_only_late_records(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="board-log-")
    split_log(odd_dir, src, "station_log", "seq", 1)
    split_log(odd_dir, src, "eta_feed", "eta_offset", 5)
    paths = StreamPaths(tempfile.mkdtemp(prefix="board-stream-"))
    _run(jobs.station_windows_stream(spark, src, paths, max_files_per_trigger=1))
    out = jobs.board_windows_table(spark, paths)
    assert_same_rows(out, odd_dir, reference_sql.STATION_WINDOWS_STREAM_SQL)


def test_fence_sql_streams_equal_batch(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="fence-log-")
    split_log(odd_dir, src, "fence_events", "event_offset", 3)
    paths = StreamPaths(tempfile.mkdtemp(prefix="fence-stream-"))
    for q in jobs.fence_sql_streams(spark, src, paths, max_files_per_trigger=1):
        _run(q)
    arrivals = spark.read.parquet(paths.table("arrivals"))
    assert_same_rows(arrivals, odd_dir, reference_sql.KSQL_ARRIVALS_SQL)
    obs = spark.read.parquet(paths.table("route_observations")).drop("ingest_ts")
    assert_same_rows(obs, odd_dir, reference_sql.KSQL_ROUTE_OBSERVATIONS_SQL)


def test_ping_ingest_resumes_without_loss_or_duplicates(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="ping-log-")
    paths = StreamPaths(tempfile.mkdtemp(prefix="ping-ingest-"))
    for k in (2, 4, 7):
        split_log(odd_dir, src, "pings", "ping_id", 7, first=k)
        for q in jobs.ping_ingest_stream(spark, src, paths, max_files_per_trigger=1):
            _run(q)
    out = spark.read.parquet(paths.table("clean_pings")).select(
        "ping_id", "vehicle_id", "route", "name", "moment", "lat", "lon", "ingest_ts", "day")
    assert_same_rows(out, odd_dir, reference_sql.PING_INGEST_SQL)
    bad = spark.read.parquet(paths.table("ping_quarantine"))
    assert bad.select("ping_id").distinct().count() == bad.count()
