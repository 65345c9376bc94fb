"""The fleet's tables and the derived datasets every job starts from.

``Fleet`` reads the four logs below one folder and builds the datasets the
queries share: decoded station versions, clean pings, hits, samples and
candidates.  Each of these stages is written once as a Parquet table below
the cluster's shared folder (``spark.checkpoint.dir``) and read back, the
way the live system writes each stage to a log for the next one.  That cuts
the lineage, so a job that uses hits twice does not compute them twice, a
lost executor only repeats work since the last written stage, and later
stages read columnar files with pushed-down filters.  Within one
application, every job over the same files reuses the written stages; once a
log gains, loses or changes a file, the next job writes them anew.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geofence, model, routes, samples
from ..sources import eta, fence, pings, stations
from ..session import new_run_dir
from ..sources.logs import read_log

# (application id, logs folder, state of its files) -> folder holding the written stages.
_STAGE_DIRS: dict[tuple[str, str, str], str] = {}
_WRITTEN: set[str] = set()
_WRITING: dict[str, threading.Lock] = {}
_LOCK = threading.Lock()

# The logs that stages are built from.
STAGE_LOGS = ("pings", "station_log")


def forget_stages() -> None:
    """Make the next jobs recompute and rewrite every stage, even if no file has changed."""
    with _LOCK:
        _STAGE_DIRS.clear()
        _WRITTEN.clear()


class Fleet:
    """Inputs and shared derived datasets of one fleet's logs under ``base_dir``.

    With ``materialize`` off, stages stay lazy and each job is one plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.materialize = materialize

    @cached_property
    def _files(self) -> str:
        """Names, sizes and times of the logs' files, as one digest; reads no content."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load([f"{self.base_dir}/{name}.parquet" for name in STAGE_LOGS])
                 .select("path", "length", F.unix_micros("modificationTime")))
        return files.agg(F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("*")))), 256)).first()[0]

    def _stage_dir(self) -> str:
        key = (self.spark.sparkContext.applicationId, self.base_dir, self._files)
        with _LOCK:
            if key not in _STAGE_DIRS:
                _STAGE_DIRS[key] = new_run_dir(self.spark, "fleet-stages")
            return _STAGE_DIRS[key]

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage ``name``, written once by ``build`` and read back as a table."""
        if not self.materialize:
            return build()
        path = f"{self._stage_dir()}/{name}"
        with _LOCK:
            writing = _WRITING.setdefault(path, threading.Lock())
        with writing:  # a second job waits for the first to finish this stage
            if path not in _WRITTEN:
                build().write.mode("overwrite").parquet(path)
                _WRITTEN.add(path)
        return self.spark.read.parquet(path)

    def log(self, name: str) -> DataFrame:
        return read_log(self.spark, self.base_dir, name)

    # stations
    @cached_property
    def station_records(self) -> DataFrame:
        return stations.decode_station_log(self.log("station_log"))

    @cached_property
    def station_versions(self) -> DataFrame:
        return self.stage("station_versions",
                          lambda: stations.station_history(self.station_records))

    # pings
    @cached_property
    def clean_pings(self) -> DataFrame:
        return self.stage("clean_pings", lambda: pings.clean_pings(self.log("pings")))

    @cached_property
    def hits_with_positions(self) -> DataFrame:
        return self.stage("hits", lambda: geofence.geofence_join(
            self.clean_pings, self.station_versions,
            keep=["ping_id", "vehicle_id", "route", "moment", "lat", "lon"]))

    @cached_property
    def hits(self) -> DataFrame:
        return self.hits_with_positions.select(*geofence.HIT_COLUMNS)

    @cached_property
    def samples(self) -> DataFrame:
        """Travel samples, left lazy: there are many per ping (every arrival of
        its vehicle in the next hour), too many to store or move."""
        return samples.travel_samples(self.clean_pings, self.hits)

    @cached_property
    def pings_with_cell(self) -> DataFrame:
        return model.with_cell(self.clean_pings.select("ping_id", "vehicle_id", "route", "name", "lat", "lon", "moment"))

    @cached_property
    def samples_by_day(self) -> DataFrame:
        """The samples dealt by route and day, for jobs that sum them where
        pings and arrivals meet.  Left lazy, as ``samples``."""
        return samples.travel_samples_by_day(self.pings_with_cell, self.hits)

    @cached_property
    def sample_totals(self) -> DataFrame:
        """The samples summed per model key and arrival time, which the model starts from."""
        return model.sample_totals(self.samples_by_day)

    @cached_property
    def travel_times(self) -> DataFrame:
        """The model over all history; it is as small as the network."""
        return self.stage("travel_times", lambda: model.learn_travel_times(self.sample_totals, self.clean_pings))

    @cached_property
    def candidates(self) -> DataFrame:
        """Left lazy: there are several per ping, cheaper to make than to store."""
        return routes.prediction_candidates(self.clean_pings, self.hits)

    # fence notifications
    @cached_property
    def fence_decoded(self) -> DataFrame:
        return fence.decode_fence_events(self.log("fence_events"))

    # published estimates
    def eta_decoded(self, lo_us: int | None = None, hi_us: int | None = None) -> DataFrame:
        """Decoded estimates, optionally only those logged in [lo_us, hi_us].

        The range is applied to the raw log before decoding, where it reaches
        the Parquet scan as a pushed filter.
        """
        raw = self.log("eta_feed")
        if lo_us is not None:
            raw = raw.where(F.col("ingest_ts") >= F.timestamp_micros(F.lit(lo_us)))
        if hi_us is not None:
            raw = raw.where(F.col("ingest_ts") <= F.timestamp_micros(F.lit(hi_us)))
        return eta.decode_eta_feed(raw)
