"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each ``*_SQL`` constant is a self-contained statement over the logs
registered as views ``station_log``, ``pings``, ``fence_events`` and
``eta_feed``.  They are written the naive way (cross joins with a distance
filter, correlated ranges) and serve as an independent statement of the
results that the Spark jobs compute the scalable way; the tests compare the
two on small tables.  Time parameters are resolved from the data the same
way the jobs resolve them.
"""

from __future__ import annotations

from ..functions.geo import GEOHASH_ALPHABET


def _geohash_sql(lat: str, lon: str, precision: int = 7) -> str:
    """Geohash of (lat, lon) in DuckDB SQL, by the same bit rule as the Column form."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = (f"least(greatest(floor(({lon} + 180.0) / 360.0 * {float(1 << lon_bits)}), 0), "
         f"{(1 << lon_bits) - 1})::BIGINT")
    y = (f"least(greatest(floor(({lat} + 90.0) / 180.0 * {float(1 << lat_bits)}), 0), "
         f"{(1 << lat_bits) - 1})::BIGINT")

    def bit(i: int) -> str:
        if i % 2 == 0:
            return f"(({x} >> {lon_bits - 1 - i // 2}) & 1)"
        return f"(({y} >> {lat_bits - 1 - i // 2}) & 1)"

    chars = []
    for k in range(precision):
        digit = " + ".join(f"{bit(5 * k + m)} * {1 << (4 - m)}" for m in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({digit})::INTEGER + 1, 1)")
    return " || ".join(chars)


def _strict_int(text: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {typ}) END"


def _ms_between(a: str, b: str) -> str:
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return f"(CASE WHEN {d} >= 0 THEN {d} // 1000 ELSE -((-{d}) // 1000) END)"


def _div_trunc(a: str, b: str) -> str:
    return f"(CASE WHEN {a} >= 0 THEN {a} // {b} ELSE -((-{a}) // {b}) END)"


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _floor_us(ts: str, step_us: int) -> str:
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {step_us}))"


def _haversine(lat1, lon1, lat2, lon2) -> str:
    return (f"2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2}) / 2 - radians({lat1}) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin(radians({lon2}) / 2 - radians({lon1}) / 2), 2))))")


# Clean pings: usable rows, each ping_id once.
CLEAN_PINGS_CTE = """
clean AS (
  SELECT DISTINCT ON (ping_id) ping_id, vehicle_id, route, name, moment, lat, lon, ingest_ts
  FROM pings
  WHERE vehicle_id IS NOT NULL AND route IS NOT NULL AND moment IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)"""

# Decoded station records and their validity; versions with validity intervals.
STATIONS_CTE = f"""
srec AS (SELECT DISTINCT ON (seq) station_id, payload, ts, seq FROM station_log),
sjson AS (
  SELECT *, payload IS NULL AS is_delete,
         payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' AS decoded
  FROM srec
),
sdec AS (
  SELECT station_id, payload, ts, seq, is_delete, decoded,
         CASE WHEN decoded THEN {_strict_int("json_extract_string(payload, '$.id')")} END AS payload_id,
         CASE WHEN decoded THEN json_extract_string(payload, '$.name') END AS name,
         CASE WHEN decoded THEN TRY_CAST(json_extract_string(payload, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN decoded THEN TRY_CAST(json_extract_string(payload, '$.lon') AS DOUBLE) END AS lon
  FROM sjson
),
svalid AS (
  SELECT * FROM sdec
  WHERE is_delete OR (decoded AND payload_id = station_id AND name IS NOT NULL
                      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
),
hist AS (
  SELECT * FROM (
    SELECT seq, station_id, name, lat, lon, is_delete, ts AS valid_from,
           lead(ts) OVER (PARTITION BY station_id ORDER BY ts, seq) AS valid_to
    FROM svalid) WHERE NOT is_delete
)"""

HITS_CTE = f"""
hits AS (
  SELECT * FROM (
    SELECT p.ping_id, p.vehicle_id, p.route, p.moment, h.station_id,
           {_haversine("p.lat", "p.lon", "h.lat", "h.lon")} AS meters
    FROM clean p JOIN hist h
      ON h.valid_from <= p.moment AND (h.valid_to IS NULL OR p.moment < h.valid_to))
  WHERE meters <= 50.0
)"""

SAMPLES_CTE = f"""
samples AS (
  SELECT p.ping_id, a.ping_id AS arrival_ping_id, a.station_id, p.vehicle_id, p.route, p.name,
         p.lat, p.lon, a.moment AS arrival_ts, {_ms_between("p.moment", "a.moment")} AS togo_ms
  FROM clean p JOIN hits a ON a.vehicle_id = p.vehicle_id
   AND a.moment >= p.moment AND a.moment <= p.moment + INTERVAL 1 HOUR
)"""

_CELL = _geohash_sql("lat", "lon")

MODEL_CTE = f"""
cells AS (SELECT *, {_CELL} AS geohash FROM samples),
agg AS (
  SELECT route, geohash, station_id, count(*)::BIGINT AS n, sum(togo_ms)::BIGINT AS sum_ms
  FROM cells GROUP BY route, geohash, station_id
),
lastsample AS (
  SELECT * FROM (
    SELECT route, geohash, station_id, togo_ms, name, lat, lon,
           row_number() OVER (PARTITION BY route, geohash, station_id
                              ORDER BY arrival_ts DESC, arrival_ping_id DESC, ping_id DESC) AS rn
    FROM cells) WHERE rn = 1
),
model AS (
  SELECT a.route, a.geohash, a.station_id,
         a.route::VARCHAR || '/' || a.geohash || '/' || a.station_id::VARCHAR AS segment,
         a.n, a.sum_ms, {_div_trunc("a.sum_ms", "a.n")} AS avg_ms, l.name, l.lat, l.lon
  FROM agg a JOIN lastsample l USING (route, geohash, station_id)
)"""

CANDIDATES_CTE = """
firstseen AS (SELECT route, station_id, min(moment) AS first FROM hits GROUP BY route, station_id),
cand AS (
  SELECT p.ping_id, f.station_id, p.vehicle_id, p.route, p.name, p.lat, p.lon, p.moment
  FROM clean p JOIN firstseen f ON f.route = p.route AND f.first <= p.moment
  WHERE EXISTS (SELECT 1 FROM hits h WHERE h.route = p.route
                AND h.moment >= p.moment - INTERVAL 1 DAY AND h.moment <= p.moment)
)"""

PREDICT_CTE = f"""
ccell AS (SELECT *, {_CELL} AS geohash FROM cand),
scell AS (SELECT *, {_CELL} AS geohash FROM samples),
pred AS (
  SELECT c.ping_id, c.station_id, c.vehicle_id, c.route, c.name, c.moment,
         {_div_trunc("sum(s.togo_ms)::BIGINT", "count(*)")} AS togo_ms
  FROM ccell c JOIN scell s
    ON s.route = c.route AND s.geohash = c.geohash AND s.station_id = c.station_id
   AND s.arrival_ts < c.moment
  GROUP BY c.ping_id, c.station_id, c.vehicle_id, c.route, c.name, c.moment
)"""

ETA_CTE = f"""
erec AS (SELECT DISTINCT ON (eta_offset) * FROM eta_feed),
edec AS (
  SELECT eta_offset,
         json_extract_string(value, '$.id') AS vehicle_id,
         {_strict_int("json_extract_string(value, '$.route')")} AS route,
         json_extract_string(value, '$.name') AS name,
         {_strict_int("json_extract_string(value, '$.togo')", "BIGINT")} AS togo_ms,
         {_strict_int("json_extract_string(value, '$._goto')")} AS station_id,
         ingest_ts
  FROM erec WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
named AS (
  SELECT e.eta_offset, e.vehicle_id, e.route, e.togo_ms, e.station_id, h.name AS station_name,
         e.ingest_ts
  FROM edec e JOIN hist h ON h.station_id = e.station_id AND h.valid_from <= e.ingest_ts
   AND (h.valid_to IS NULL OR e.ingest_ts < h.valid_to)
  WHERE e.vehicle_id IS NOT NULL AND e.togo_ms IS NOT NULL
)"""

FENCE_CTE = f"""
frec AS (SELECT DISTINCT ON (event_offset) * FROM fence_events),
fobj AS (SELECT * FROM frec WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fdec AS (
  SELECT event_offset, json_extract_string(value, '$.id') AS vehicle_id,
         TRY_CAST(json_extract_string(value, '$.time') AS TIMESTAMPTZ) AS time,
         {_strict_int("json_extract_string(value, '$.fields.route')")} AS route,
         coalesce(json_type(value, '$.nearby') = 'OBJECT', false) AS has_nearby,
         json_extract_string(value, '$.nearby.id') AS nearby_id,
         ingest_ts
  FROM fobj
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CURRENT_STATIONS_SQL = _with(STATIONS_CTE) + """
SELECT station_id, name, lat, lon, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) AS rn FROM svalid)
WHERE rn = 1 AND NOT is_delete"""

STATION_HISTORY_SQL = _with(STATIONS_CTE) + """
SELECT seq, station_id, name, lat, lon, valid_from, valid_to FROM hist"""

STATION_KEY_MISMATCHES_SQL = _with(STATIONS_CTE) + """
SELECT seq, station_id, payload_id, ts FROM sdec
WHERE decoded AND payload_id IS NOT NULL AND payload_id <> station_id"""

PING_INGEST_SQL = _with(CLEAN_PINGS_CTE) + f"""
SELECT *, {_utc_date("moment")} AS day FROM clean"""

VEHICLE_POSITIONS_SQL = _with(CLEAN_PINGS_CTE) + """
SELECT vehicle_id, route, lat, lon, moment, ping_id FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY moment DESC, ping_id DESC) AS rn
  FROM clean) WHERE rn = 1"""

DUPLICATE_PING_REPORT_SQL = f"""
SELECT {_utc_date("ingest_ts")} AS day, count(*) AS records, count(DISTINCT ping_id) AS distinct_pings,
       count(*) - count(DISTINCT ping_id) AS repeats
FROM pings GROUP BY 1"""

LATE_PINGS_SQL = f"""
SELECT DISTINCT ping_id, vehicle_id, route, moment, ingest_ts, {_ms_between("moment", "ingest_ts")} AS lag_ms
FROM pings WHERE moment IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(moment) > 3600000000"""

GEOHASH_CELLS_SQL = _with(CLEAN_PINGS_CTE) + f"""
SELECT ping_id, lat, lon, {_CELL} AS geohash FROM clean"""

GEOFENCE_HITS_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + "SELECT * FROM hits"

ARRIVALS_PER_STATION_HOUR_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + f"""
SELECT station_id, {_floor_us("moment", 3_600_000_000)} AS hour, count(*) AS hits,
       count(DISTINCT vehicle_id) AS vehicles
FROM hits GROUP BY 1, 2"""

_SEQ_CTE = """
seq AS (
  SELECT vehicle_id, ping_id, moment, route,
         row_number() OVER (PARTITION BY vehicle_id ORDER BY moment, ping_id) AS pos
  FROM clean
),
hseq AS (SELECT h.station_id, s.* FROM hits h JOIN seq s USING (vehicle_id, ping_id)),
runs AS (
  SELECT vehicle_id, station_id, pos - row_number() OVER (
           PARTITION BY vehicle_id, station_id ORDER BY pos) AS grp,
         pos, ping_id, moment, route
  FROM hseq
),
visits AS (
  SELECT vehicle_id, station_id, arg_min(ping_id, pos) AS first_ping_id, arg_min(route, pos) AS route,
         min(moment) AS arrived, arg_max(moment, pos) AS departed, count(*)::BIGINT AS pings,
         max(pos) AS last_pos
  FROM runs GROUP BY vehicle_id, station_id, grp
)"""

STATION_VISITS_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, _SEQ_CTE) + f"""
SELECT vehicle_id, station_id, first_ping_id, route, arrived, departed, pings,
       {_ms_between("arrived", "departed")} AS dwell_ms
FROM visits"""

GEOFENCE_EXITS_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, _SEQ_CTE) + """
SELECT v.vehicle_id, s.ping_id, s.moment, v.station_id
FROM visits v JOIN seq s ON s.vehicle_id = v.vehicle_id AND s.pos = v.last_pos + 1"""

ROUTE_HEADWAYS_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, _SEQ_CTE) + f"""
SELECT * FROM (
  SELECT route, station_id, vehicle_id, first_ping_id, arrived,
         lag(vehicle_id) OVER w AS prev_vehicle_id,
         {_ms_between("lag(arrived) OVER w", "arrived")} AS headway_ms
  FROM visits
  WINDOW w AS (PARTITION BY route, station_id ORDER BY arrived, vehicle_id, first_ping_id))
WHERE prev_vehicle_id IS NOT NULL"""

LEARN_ROUTES_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + """
SELECT route, list_sort(list_distinct(list(station_id))) AS stations, count(*) AS n_hits
FROM hits GROUP BY route"""

ROUTE_CHANGELOG_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + """
SELECT h.route, h.ping_id, h.station_id, h.moment AS version_ts,
       list_sort(list_distinct(list(o.station_id))) AS stations
FROM hits h JOIN hits o ON o.route = h.route
 AND (o.moment < h.moment OR (o.moment = h.moment AND (o.ping_id < h.ping_id
      OR (o.ping_id = h.ping_id AND o.station_id <= h.station_id))))
GROUP BY h.route, h.ping_id, h.station_id, h.moment"""

TRAVEL_SAMPLES_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE) + "SELECT * FROM samples"

LEARN_TRAVEL_TIMES_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE)
                          + "SELECT * FROM model WHERE avg_ms >= 0")

LEARN_TRAVEL_TIMES_LAST_SAMPLE_SQL = (
    _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE) + """
SELECT a.route, a.geohash, a.station_id, a.n, l.togo_ms AS avg_ms, l.name, l.lat, l.lon
FROM agg a JOIN lastsample l USING (route, geohash, station_id)""")

MODEL_CHANGELOG_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE) + f"""
, versions AS (
  SELECT v.route, v.geohash, v.station_id, v.arrival_ts AS version_ts,
         count(*)::BIGINT AS n, sum(c.togo_ms)::BIGINT AS sum_ms
  FROM (SELECT DISTINCT route, geohash, station_id, arrival_ts FROM cells) v
  JOIN cells c ON c.route = v.route AND c.geohash = v.geohash AND c.station_id = v.station_id
   AND c.arrival_ts <= v.arrival_ts
  GROUP BY 1, 2, 3, 4
),
vlast AS (
  SELECT * FROM (
    SELECT route, geohash, station_id, arrival_ts, name, lat, lon,
           row_number() OVER (PARTITION BY route, geohash, station_id, arrival_ts
                              ORDER BY arrival_ping_id DESC, ping_id DESC) AS rn
    FROM cells) WHERE rn = 1
)
SELECT v.route, v.geohash, v.station_id, v.version_ts, v.n, v.sum_ms,
       {_div_trunc("v.sum_ms", "v.n")} AS avg_ms, l.name, l.lat, l.lon
FROM versions v JOIN vlast l ON l.route = v.route AND l.geohash = v.geohash
 AND l.station_id = v.station_id AND l.arrival_ts = v.version_ts
WHERE {_div_trunc("v.sum_ms", "v.n")} >= 0""")

PREDICTION_CANDIDATES_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, CANDIDATES_CTE)
                             + "SELECT * FROM cand")

PREDICT_ARRIVALS_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, CANDIDATES_CTE,
                              PREDICT_CTE) + "SELECT * FROM pred")

PREDICT_ARRIVALS_SNAPSHOT_SQL = (
    _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE, CANDIDATES_CTE) + f"""
SELECT c.ping_id, c.station_id, c.vehicle_id, c.route, c.name, c.moment, m.avg_ms AS togo_ms
FROM (SELECT *, {_CELL} AS geohash FROM cand) c
JOIN model m ON m.route = c.route AND m.geohash = c.geohash AND m.station_id = c.station_id
WHERE m.avg_ms >= 0""")

ETA_ACCURACY_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, CANDIDATES_CTE,
                          PREDICT_CTE) + """
SELECT p.ping_id, p.station_id, p.route, p.togo_ms, a.actual_ms, p.togo_ms - a.actual_ms AS error_ms
FROM pred p LEFT JOIN (SELECT ping_id, station_id, min(togo_ms) AS actual_ms FROM samples
                       GROUP BY 1, 2) a USING (ping_id, station_id)""")

PUBLISHED_ETA_ACCURACY_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, ETA_CTE) + """,
shown AS (
  SELECT n.station_id, n.ingest_ts::DATE AS day, n.togo_ms - (
    SELECT min(epoch_us(h.moment) - epoch_us(n.ingest_ts)) // 1000 FROM hits h
    WHERE h.vehicle_id = n.vehicle_id AND h.station_id = n.station_id
      AND h.moment BETWEEN n.ingest_ts AND n.ingest_ts + INTERVAL 1 HOUR) AS error_ms
  FROM named n)
SELECT station_id, day, count(*) AS estimates, count(error_ms) AS arrived,
       avg(error_ms) AS mean_error_ms, avg(abs(error_ms)) AS mean_abs_error_ms
FROM shown GROUP BY 1, 2"""

MODEL_COVERAGE_BY_ROUTE_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE,
                                     CANDIDATES_CTE, PREDICT_CTE) + """
SELECT c.route, c.candidates, coalesce(p.predicted, 0) AS predicted,
       coalesce(p.predicted, 0)::DOUBLE / c.candidates AS share
FROM (SELECT route, count(*) AS candidates FROM cand GROUP BY 1) c
LEFT JOIN (SELECT route, count(*) AS predicted FROM pred GROUP BY 1) p USING (route)""")

ETA_FEED_DECODE_SQL = _with(ETA_CTE.split(",\nnamed AS")[0]) + "SELECT * FROM edec"

NAMED_PREDICTIONS_SQL = _with(STATIONS_CTE, ETA_CTE) + "SELECT * FROM named"

STATION_WINDOWS_SQL = _with(STATIONS_CTE, ETA_CTE) + f"""
, w AS (SELECT *, {_floor_us("ingest_ts", 1_000_000)} AS window_start FROM named),
per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, window_start, vehicle_id
                                 ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM w) WHERE rn = 1
),
nm AS (
  SELECT * FROM (
    SELECT station_id, window_start, station_name AS sname,
           row_number() OVER (PARTITION BY station_id, window_start
                              ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM w) WHERE rn = 1
)
SELECT per.station_id, per.window_start, per.vehicle_id, per.window_start + INTERVAL 1 SECOND AS window_end,
       nm.sname AS station_name, per.togo_ms AS ms_until_arrival
FROM per JOIN nm USING (station_id, window_start)"""

BOARD_REPLAY_SQL = _with(STATIONS_CTE, ETA_CTE) + f"""
, w AS (SELECT *, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 1000000 AS wus FROM named),
e AS (
  SELECT *, make_timestamptz(a) AS as_of FROM (
    SELECT *, unnest([wus, wus + 1000000, wus + 2000000]) AS a FROM w)
  WHERE a >= epoch_us(ingest_ts)
),
per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, station_id, vehicle_id
                                 ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM e) WHERE rn = 1
),
nm AS (
  SELECT * FROM (
    SELECT as_of, station_id, station_name AS sname,
           row_number() OVER (PARTITION BY as_of, station_id
                              ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM e) WHERE rn = 1
)
SELECT per.as_of, per.station_id, per.vehicle_id, nm.sname AS station_name, per.togo_ms AS ms_until_arrival
FROM per JOIN nm USING (as_of, station_id)"""

STATION_BOARD_SQL = _with(STATIONS_CTE, ETA_CTE) + """
, now AS (SELECT arg_max(ingest_ts, (ingest_ts, eta_offset)) AS as_of FROM named),
kept AS (
  SELECT n.* FROM named n, now
  WHERE n.ingest_ts <= now.as_of
    AND epoch_us(n.ingest_ts) - epoch_us(n.ingest_ts) % 1000000 >= epoch_us(now.as_of) - 2000000
),
per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, vehicle_id
                                 ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM kept) WHERE rn = 1
),
nm AS (
  SELECT * FROM (
    SELECT station_id, station_name AS sname,
           row_number() OVER (PARTITION BY station_id ORDER BY ingest_ts DESC, eta_offset DESC) AS rn
    FROM kept) WHERE rn = 1
)
SELECT per.station_id, per.vehicle_id, nm.sname AS station_name, per.togo_ms AS ms_until_arrival
FROM per JOIN nm USING (station_id)"""

FENCE_EVENT_DECODE_SQL = _with(FENCE_CTE) + """
SELECT event_offset, vehicle_id, time, route, has_nearby,
       CASE WHEN has_nearby THEN nearby_id END AS nearby_id, ingest_ts
FROM fdec"""

NEARBY_FILTER_SQL = _with(FENCE_CTE) + """
SELECT event_offset, vehicle_id, nearby_id FROM fdec WHERE has_nearby"""

PARSE_STATION_ID_SQL = _with(FENCE_CTE) + f"""
SELECT id_text, {_strict_int("id_text")} AS station_id
FROM (SELECT DISTINCT nearby_id AS id_text FROM fdec WHERE has_nearby AND nearby_id IS NOT NULL)"""

KSQL_ARRIVALS_SQL = _with(FENCE_CTE) + f"""
SELECT event_offset, vehicle_id AS msg_key, vehicle_id, time AS moment,
       {_strict_int("nearby_id")} AS station_id, ingest_ts
FROM fdec WHERE has_nearby AND {_strict_int("nearby_id")} IS NOT NULL"""

KSQL_ROUTE_OBSERVATIONS_SQL = _with(FENCE_CTE) + f"""
SELECT event_offset, route::VARCHAR AS msg_key, route, {_strict_int("nearby_id")} AS station_id,
       time AS moment
FROM fdec WHERE has_nearby AND route IS NOT NULL AND {_strict_int("nearby_id")} IS NOT NULL"""

LEARN_ROUTES_FROM_FENCE_LOG_SQL = f"""
SELECT route, list_sort(list_distinct(list(station_id))) AS stations, count(*) AS n_obs
FROM ({KSQL_ROUTE_OBSERVATIONS_SQL}) GROUP BY route"""

TRAVEL_SAMPLES_FROM_FENCE_LOG_SQL = _with(CLEAN_PINGS_CTE) + f"""
, arr AS ({KSQL_ARRIVALS_SQL})
SELECT p.ping_id, a.event_offset, a.station_id, p.vehicle_id, p.route, p.name, p.lat, p.lon,
       a.moment AS arrival_ts, {_ms_between("p.moment", "a.moment")} AS togo_ms
FROM clean p JOIN arr a ON a.vehicle_id = p.vehicle_id AND a.moment IS NOT NULL
 AND a.moment >= p.moment AND a.moment <= p.moment + INTERVAL 1 HOUR"""

STAGE_COUNTS_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE) + """
SELECT 'clean_pings' AS stage, count(*) AS records, min(moment) AS min_ts, max(moment) AS max_ts FROM clean
UNION ALL SELECT 'hits', count(*), min(moment), max(moment) FROM hits
UNION ALL SELECT 'samples', count(*), min(arrival_ts), max(arrival_ts) FROM samples
UNION ALL SELECT 'model', (SELECT count(*) FROM model WHERE avg_ms >= 0),
                 (SELECT min(arrival_ts) FROM samples), (SELECT max(arrival_ts) FROM samples)""")

LOG_COPY_SQL = "SELECT DISTINCT eta_offset, msg_key, value, ingest_ts FROM eta_feed"

MODEL_STREAM_SQL = (_with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, MODEL_CTE) + """
SELECT route, geohash, station_id, n, sum_ms, avg_ms, name, lat, lon FROM model WHERE avg_ms >= 0""")

# Windows over the estimates that are not too late for the five-second store:
# stream time before a record is the latest log time of earlier records.
STATION_WINDOWS_STREAM_SQL = _with(STATIONS_CTE, ETA_CTE) + f"""
, timed AS (
  SELECT *, max(ingest_ts) OVER (ORDER BY eta_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS stream_time
  FROM named
),
w AS (
  SELECT * FROM (SELECT *, {_floor_us("ingest_ts", 1_000_000)} AS window_start FROM timed)
  WHERE stream_time IS NULL OR epoch_us(window_start) + 5000000 > epoch_us(stream_time)
),
per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, window_start, vehicle_id
                                 ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM w) WHERE rn = 1
),
nm AS (
  SELECT * FROM (
    SELECT station_id, window_start, station_name AS sname,
           row_number() OVER (PARTITION BY station_id, window_start
                              ORDER BY ingest_ts DESC, eta_offset DESC) AS rn FROM w) WHERE rn = 1
)
SELECT per.station_id, per.window_start, per.vehicle_id, per.window_start + INTERVAL 1 SECOND AS window_end,
       nm.sname AS station_name, per.togo_ms AS ms_until_arrival
FROM per JOIN nm USING (station_id, window_start)"""

TRAVEL_SAMPLES_INGEST_CLOCK_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + f"""
SELECT p.ping_id, a.ping_id AS arrival_ping_id, a.station_id, p.vehicle_id, p.route, p.name,
       p.lat, p.lon, a.moment AS arrival_ts, ap.ingest_ts AS arrival_ingest_ts,
       {_ms_between("p.moment", "a.moment")} AS togo_ms
FROM clean p JOIN hits a ON a.vehicle_id = p.vehicle_id
JOIN clean ap ON ap.ping_id = a.ping_id
WHERE ap.ingest_ts >= p.ingest_ts AND ap.ingest_ts <= p.ingest_ts + INTERVAL 1 HOUR"""

MODEL_CHANGELOG_COALESCED_SQL = f"""
SELECT route, geohash, station_id, {_floor_us("version_ts", 1_000_000)} AS interval_start,
       max(version_ts) AS version_ts, arg_max(n, version_ts) AS n,
       arg_max(sum_ms, version_ts) AS sum_ms, arg_max(avg_ms, version_ts) AS avg_ms
FROM ({MODEL_CHANGELOG_SQL}) GROUP BY 1, 2, 3, 4"""

# What was known when each ping was read, in the order of ping_id.
_LIVE_CTE = """
hin AS (SELECT h.*, c.ingest_ts FROM hits h JOIN clean c USING (ping_id)),
first_seen AS (SELECT route, station_id, min(ping_id) AS first FROM hits GROUP BY ALL),
live_candidates AS (
  SELECT p.ping_id, f.station_id, p.vehicle_id, p.route, p.name, p.lat, p.lon, p.moment, p.ingest_ts
  FROM clean p JOIN first_seen f ON f.route = p.route AND f.first <= p.ping_id
  WHERE EXISTS (SELECT 1 FROM hin h WHERE h.route = p.route AND h.ping_id <= p.ping_id
                AND h.ingest_ts BETWEEN p.ingest_ts - INTERVAL 1 DAY AND p.ingest_ts)
)"""

CANDIDATES_STREAM_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, _LIVE_CTE) + """
SELECT * FROM live_candidates"""

FENCE_NOTIFICATIONS_STREAM_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE) + """,
track AS (
  SELECT *, lag(ping_id) OVER (PARTITION BY vehicle_id ORDER BY ping_id) AS previous FROM clean
)
SELECT ping_id, station_id, 'nearby' AS kind, vehicle_id, route, moment, meters FROM hits
UNION ALL
SELECT t.ping_id, h.station_id, 'faraway', t.vehicle_id, t.route, t.moment, NULL
FROM track t JOIN hits h ON h.ping_id = t.previous
WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.ping_id = t.ping_id AND o.station_id = h.station_id)"""

LIVE_BOARDS_SQL = _with(CLEAN_PINGS_CTE, STATIONS_CTE, HITS_CTE, SAMPLES_CTE, _LIVE_CTE) + f""",
learned AS (
  SELECT route, {_CELL} AS geohash, station_id, greatest(ping_id, arrival_ping_id) AS known,
         count(*) AS n, sum(togo_ms) AS total
  FROM samples GROUP BY ALL
),
asked AS (SELECT *, {_CELL} AS geohash FROM live_candidates),
means AS (
  SELECT a.ping_id, a.station_id, a.vehicle_id, a.ingest_ts,
         sum(l.total)::BIGINT AS total, sum(l.n)::BIGINT AS n
  FROM asked a JOIN learned l ON l.route = a.route AND l.geohash = a.geohash
   AND l.station_id = a.station_id AND l.known < a.ping_id
  GROUP BY ALL
),
estimates AS (
  SELECT m.*, {_div_trunc("total", "n")} AS ms, h.name, {_floor_us("m.ingest_ts", 1_000_000)} AS window_start
  FROM means m JOIN hist h ON h.station_id = m.station_id AND h.valid_from <= m.ingest_ts
   AND (h.valid_to IS NULL OR m.ingest_ts < h.valid_to)
),
names AS (
  SELECT station_id, window_start, arg_max(name, (ingest_ts, ping_id)) AS station_name
  FROM estimates GROUP BY ALL
)
SELECT station_id, window_start, vehicle_id, window_start + INTERVAL 1 SECOND AS window_end,
       any_value(station_name) AS station_name, arg_max(ms, (ingest_ts, ping_id)) AS ms_until_arrival
FROM estimates JOIN names USING (station_id, window_start)
GROUP BY station_id, window_start, vehicle_id"""

STATION_LEG_TIMES_SQL = f"""
WITH visits AS ({STATION_VISITS_SQL}),
steps AS (
  SELECT route, station_id, departed, lead(station_id) OVER w AS to_station_id, lead(arrived) OVER w AS reached
  FROM visits WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrived, first_ping_id, station_id)
),
runs AS (SELECT *, {_ms_between("departed", "reached")} AS ms FROM steps WHERE to_station_id <> station_id),
sums AS (
  SELECT route, station_id AS from_station_id, to_station_id, count(*) AS runs, sum(ms)::BIGINT AS total
  FROM runs GROUP BY ALL
)
SELECT route, from_station_id, to_station_id, runs, {_div_trunc("total", "runs")} AS avg_ms FROM sums"""

VISIT_DWELL_BY_STATION_HOUR_SQL = f"""
WITH visits AS ({STATION_VISITS_SQL})
SELECT station_id, {_floor_us("arrived", 3_600_000_000)} AS hour, count(*) AS visits,
       quantile_disc(dwell_ms, 0.5) AS p50_ms, quantile_disc(dwell_ms, 0.95) AS p95_ms,
       quantile_disc(dwell_ms, 0.99) AS p99_ms
FROM visits GROUP BY 1, 2"""

MODEL_DRIFT_SQL = f"""
WITH versions AS ({MODEL_CHANGELOG_SQL}),
days AS (
  SELECT route, geohash, station_id, {_utc_date("version_ts")} AS day,
         arg_max(n, version_ts) AS n, arg_max(avg_ms, version_ts) AS avg_ms
  FROM versions GROUP BY ALL
)
SELECT *, avg_ms - lag(avg_ms) OVER (PARTITION BY route, geohash, station_id ORDER BY day) AS change_ms FROM days"""

LATE_FENCE_NOTIFICATIONS_SQL = f"""
WITH events AS ({FENCE_EVENT_DECODE_SQL})
SELECT event_offset, vehicle_id, has_nearby, time, ingest_ts, {_ms_between("time", "ingest_ts")} AS lag_ms
FROM events WHERE ingest_ts - time > INTERVAL 1 MINUTE"""
