"""Explicit schemas of the four input logs; nothing is inferred on read."""

from pyspark.sql import types as T

STATION_LOG = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

PINGS = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("moment", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

FENCE_EVENTS = T.StructType([
    T.StructField("event_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

ETA_FEED = T.StructType([
    T.StructField("eta_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

LOG_SCHEMAS = {
    "station_log": STATION_LOG,
    "pings": PINGS,
    "fence_events": FENCE_EVENTS,
    "eta_feed": ETA_FEED,
}

# JSON leaves are read as text and cast afterwards, so that quoted numbers
# and numbers written as JSON numbers decode alike and nothing becomes 0.
STATION_PAYLOAD = "id string, name string, lat string, lon string, _corrupt_record string"
FENCE_DOC = ("id string, time string, fields string, nearby string, faraway string, "
             "_corrupt_record string")
FENCE_NEARBY = "key string, id string, object string, meters string, _corrupt_record string"
FENCE_FIELDS = "route string, _corrupt_record string"
ETA_DOC = "id string, route string, name string, togo string, _goto string, _corrupt_record string"
