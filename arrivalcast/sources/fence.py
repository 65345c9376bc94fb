"""Geofence webhook notifications: schema on read and quarantine.

Each notification is a JSON document.  Only the members the arrival and
route queries need are decoded; unknown members are ignored and member
names are case-sensitive.  Leaves are read as text and cast afterwards, so a
number written as text and a JSON number decode alike, and a missing value
stays null instead of becoming 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import parse_int32
from ..functions.jsondoc import is_json_object
from ..schemas import FENCE_DOC, FENCE_FIELDS, FENCE_NEARBY

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


# A date and a time of day; a shorter text would be completed with today's date.
_FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"


def parse_fence_events(events: DataFrame, distinct: bool = True) -> DataFrame:
    """All distinct notifications (by ``event_offset``) with ``valid`` and decoded members.

    Streams pass ``distinct=False`` and drop redelivered copies with a
    watermark instead, which keeps their state bounded.
    """
    if distinct:
        events = events.dropDuplicates(["event_offset"])
    doc = F.from_json("value", FENCE_DOC, _JSON_OPTS)
    d = events.withColumn("_doc", doc)
    nearby_raw = F.col("_doc.nearby")
    d = d.withColumn("_nb", F.from_json(nearby_raw, FENCE_NEARBY, _JSON_OPTS))
    d = d.withColumn("_fields", F.from_json(F.col("_doc.fields"), FENCE_FIELDS, _JSON_OPTS))
    has_nearby = is_json_object(nearby_raw, F.col("_nb"))
    faraway = F.coalesce(F.array_contains(F.json_object_keys("value"), "faraway"), F.lit(False))
    fields_ok = is_json_object(F.col("_doc.fields"), F.col("_fields"))
    return d.select(
        "event_offset",
        F.col("_doc.id").alias("vehicle_id"),
        F.when(F.col("_doc.time").rlike(_FULL_TIME), F.try_to_timestamp(F.col("_doc.time"))).alias("time"),
        F.when(fields_ok, parse_int32(F.col("_fields.route"))).alias("route"),
        has_nearby.alias("has_nearby"),
        F.when(has_nearby, F.col("_nb.key")).alias("nearby_key"),
        F.when(has_nearby, F.col("_nb.id")).alias("nearby_id"),
        F.when(has_nearby, F.col("_nb.object")).alias("nearby_object"),
        F.when(has_nearby, F.col("_nb.meters").try_cast("double")).alias("meters"),
        faraway.alias("faraway"),
        "ingest_ts",
        "msg_key", "value",
        is_json_object(F.col("value"), F.col("_doc")).alias("valid"),
    )


DECODED_COLUMNS = ["event_offset", "vehicle_id", "time", "route", "has_nearby", "nearby_key",
                   "nearby_id", "nearby_object", "meters", "faraway", "ingest_ts"]


def decode_fence_events(events: DataFrame, distinct: bool = True) -> DataFrame:
    """Decoded notifications, one row per distinct ``event_offset`` that is a JSON object."""
    return parse_fence_events(events, distinct).where("valid").select(*DECODED_COLUMNS)


def fence_quarantine(events: DataFrame) -> DataFrame:
    """Notifications that are not JSON objects, kept verbatim for inspection."""
    return (parse_fence_events(events).where(~F.col("valid"))
            .select("event_offset", "msg_key", "value", "ingest_ts",
                    F.lit("not a JSON object").alias("reason")))
