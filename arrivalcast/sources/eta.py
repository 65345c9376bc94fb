"""The published arrival-estimate log that feeds the station boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import parse_int32, parse_int64
from ..functions.jsondoc import is_json_object
from ..schemas import ETA_DOC

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

ETA_COLUMNS = ["eta_offset", "vehicle_id", "route", "name", "togo_ms", "station_id", "ingest_ts"]


def parse_eta_feed(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Every distinct record (by ``eta_offset``) with ``valid`` and typed members.

    Integers are accepted as JSON integers or as quoted text of an optional
    sign and ASCII digits; anything else, and values out of range, give null.
    """
    doc = F.from_json("value", ETA_DOC, _JSON_OPTS)
    if distinct:
        feed = feed.dropDuplicates(["eta_offset"])
    d = feed.withColumn("_doc", doc)
    return d.select(
        "eta_offset",
        F.col("_doc.id").alias("vehicle_id"),
        parse_int32(F.col("_doc.route")).alias("route"),
        F.col("_doc.name").alias("name"),
        parse_int64(F.col("_doc.togo")).alias("togo_ms"),
        parse_int32(F.col("_doc._goto")).alias("station_id"),
        "ingest_ts", "msg_key", "value",
        is_json_object(F.col("value"), F.col("_doc")).alias("valid"),
    )


def decode_eta_feed(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed estimates, one row per distinct ``eta_offset`` whose value is a JSON object."""
    return parse_eta_feed(feed, distinct).where("valid").select(*ETA_COLUMNS)


def eta_quarantine(feed: DataFrame) -> DataFrame:
    """Records that are not JSON objects."""
    return (parse_eta_feed(feed).where(~F.col("valid"))
            .select("eta_offset", "msg_key", "value", "ingest_ts",
                    F.lit("not a JSON object").alias("reason")))
