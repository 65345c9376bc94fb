"""The station changelog: decoding, validity, history and current state.

The log is a compacted topic: each record carries the station id as its key
and the station as JSON text, or null to delete it.  It stays small whatever
the fleet size (one record per station edit), which is what allows the
decoded station versions to be broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import parse_int32
from ..functions.jsondoc import is_json_object
from ..schemas import STATION_PAYLOAD

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_station_log(log: DataFrame) -> DataFrame:
    """Decode every distinct record (by ``seq``) and classify it.

    Adds ``is_delete``, the decoded ``payload_id``, ``name``, ``lat``, ``lon``,
    ``valid`` and, for invalid records, ``reason``.  A record is valid when it
    is a deletion (null payload) or decodes to an object whose id equals the
    record key, with a name and coordinates in range.  Numbers may be JSON
    numbers or quoted text.  Names are kept exactly as written.
    """
    distinct = log.dropDuplicates(["seq"])
    doc = F.from_json("payload", STATION_PAYLOAD, _JSON_OPTS)
    d = distinct.withColumn("_doc", doc)
    is_delete = F.col("payload").isNull()
    decoded = is_json_object(F.col("payload"), F.col("_doc"))
    payload_id = parse_int32(F.col("_doc.id"))
    lat, lon = (F.when(F.col(c).rlike(_DECIMAL), F.col(c).try_cast("double")) for c in ("_doc.lat", "_doc.lon"))
    d = d.select(
        "station_id", "payload", "ts", "seq",
        is_delete.alias("is_delete"),
        decoded.alias("decoded"),
        F.when(decoded, payload_id).alias("payload_id"),
        F.when(decoded, F.col("_doc.name")).alias("name"),
        F.when(decoded, lat).alias("lat"),
        F.when(decoded, lon).alias("lon"),
    )
    reason = (
        F.when(F.col("is_delete"), F.lit(None))
        .when(~F.col("decoded"), F.lit("undecodable payload"))
        .when(F.col("payload_id").isNull(), F.lit("missing or non-integer id"))
        .when(F.col("payload_id") != F.col("station_id"), F.lit("payload id differs from key"))
        .when(F.col("name").isNull(), F.lit("missing name"))
        .when(~F.col("lat").between(-90.0, 90.0) | F.col("lat").isNull(), F.lit("latitude out of range"))
        .when(~F.col("lon").between(-180.0, 180.0) | F.col("lon").isNull(), F.lit("longitude out of range"))
    )
    return d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def station_quarantine(decoded: DataFrame) -> DataFrame:
    """Records that cannot be used, with the reason; they are otherwise ignored."""
    return decoded.where(~F.col("valid")).select("seq", "station_id", "ts", "payload", "reason")


def station_history(decoded: DataFrame) -> DataFrame:
    """Every station version with its validity interval [valid_from, valid_to).

    ``valid_to`` is the time of the station's next valid record in (ts, seq)
    order, a deletion included, or null for the open last version.  Invalid
    records neither open nor close an interval.  Looking a station up at time
    t means ``valid_from <= t < valid_to``.  ``payload_id`` is the id the
    payload itself names, kept so that enrichments can verify it.
    """
    w = Window.partitionBy("station_id").orderBy("ts", "seq")
    valid = decoded.where(F.col("valid"))
    return (
        valid.withColumn("valid_to", F.lead("ts").over(w))
        .where(~F.col("is_delete"))
        .select("seq", "station_id", "name", "lat", "lon",
                F.col("ts").alias("valid_from"), "valid_to", "payload_id")
    )


def current_stations(decoded: DataFrame) -> DataFrame:
    """Each station's state after the last valid record; deleted stations are absent."""
    last = (
        decoded.where(F.col("valid"))
        .groupBy("station_id")
        .agg(F.max_by(F.struct("is_delete", "name", "lat", "lon", "ts"),
                      F.struct("ts", "seq")).alias("s"))
    )
    return last.where(~F.col("s.is_delete")).select(
        "station_id", "s.name", "s.lat", "s.lon", "s.ts")


def station_key_mismatches(decoded: DataFrame) -> DataFrame:
    """Records whose payload names another station than the record key."""
    return decoded.where(
        F.col("decoded") & F.col("payload_id").isNotNull()
        & (F.col("payload_id") != F.col("station_id"))
    ).select("seq", "station_id", "payload_id", "ts")
