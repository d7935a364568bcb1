"""Reference SQL (DuckDB dialect) stating what the ping and topic queries return.

Each constant is a complete query over tables registered as views under their own names. They
restate the rules independently of the Spark code: a fix time is ``yyyy-M-d H:m:s`` with an
optional fraction and must be a real date-time; a series is one exact VehicleNumber in ``seq``
order; the speed of a first ping is 1.234; a zero duration gives NaN (zero distance) or
+Infinity. The tests run them with DuckDB and compare with the Spark queries.
"""

from __future__ import annotations

# Taking-part pings with their fix time in wall-clock milliseconds.
FIX_TIMES = r"""
fixed AS (
  SELECT *,
    CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,9})?')
      THEN epoch_ms(try_strptime(split_part(Time, '.', 1), '%Y-%m-%d %H:%M:%S'))
           + coalesce(try_cast(rpad(left(nullif(split_part(Time, '.', 2), ''), 3), 3, '0') AS BIGINT), 0)
    END AS fix_ms
  FROM pings
),
parts AS (SELECT * FROM fixed WHERE fix_ms IS NOT NULL)"""

# Every taking-part ping paired with its predecessor, with distance, duration and speed.
RIDES = "WITH " + FIX_TIMES + r""",
paired AS (
  SELECT parts.*,
    lag(seq) OVER s AS prev_seq, lag(Lat) OVER s AS prev_Lat, lag(Lon) OVER s AS prev_Lon,
    lag(Time) OVER s AS prev_Time, lag(fix_ms) OVER s AS prev_fix_ms,
    lead(seq) OVER s IS NOT NULL AS has_next
  FROM parts WINDOW s AS (PARTITION BY VehicleNumber ORDER BY seq)
),
measured AS (
  SELECT paired.*,
    CASE WHEN prev_seq IS NOT NULL THEN
      6371000.0 * (2 * atan2(sqrt(
        sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
        + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2)),
        sqrt(1 - (sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
        + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2)))))
    END AS Distance,
    fix_ms - prev_fix_ms AS Duration
  FROM paired
),
rides AS (
  SELECT measured.*,
    CASE WHEN prev_seq IS NULL THEN 1.234::DOUBLE
         WHEN Duration = 0 THEN CASE WHEN Distance = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
         ELSE (Distance / 1000.0::DOUBLE) / (Duration::DOUBLE / 3600000.0::DOUBLE)
    END AS Speed
  FROM measured
)
"""

RIDE_COLUMNS = "seq, vehicle_type, Lines, Lon, VehicleNumber, Time, Lat, Brigade, arrival_ts, Speed"

DELAYED_EMIT = RIDES + f"SELECT {RIDE_COLUMNS} FROM rides WHERE has_next"
PING_SPEED = RIDES + f"SELECT {RIDE_COLUMNS} FROM rides"
LATEST_STATE = RIDES + f"SELECT {RIDE_COLUMNS} FROM rides WHERE NOT has_next"
PREVIOUS_PING = RIDES + "SELECT seq, VehicleNumber, prev_seq, prev_Lat, prev_Lon, prev_Time FROM rides"
SEGMENT_METRICS = RIDES + (
    "SELECT seq, VehicleNumber, Lon, Lat, Distance, Duration, Speed FROM rides WHERE prev_seq IS NOT NULL")
HAVERSINE_M = RIDES + "SELECT seq, VehicleNumber, prev_seq, Distance FROM rides WHERE prev_seq IS NOT NULL"
DURATION_MS = RIDES + "SELECT seq, VehicleNumber, prev_seq, Duration FROM rides WHERE prev_seq IS NOT NULL"
SPEED_KMH = RIDES + "SELECT seq, VehicleNumber, Distance, Duration, Speed FROM rides WHERE prev_seq IS NOT NULL"
SPEED_OUTLIERS = RIDES + (
    "SELECT seq, VehicleNumber, Distance, Duration, Speed FROM rides "
    "WHERE prev_seq IS NOT NULL AND NOT isnan(Speed) AND (Speed > 120 OR Speed < 0)")
VEHICLE_DISTANCE_TOTALS = RIDES + """
SELECT VehicleNumber, count(*) AS pings, count(prev_seq) AS segments,
       coalesce(sum(Distance), 0.0) AS distance_m,
       coalesce(sum(CASE WHEN Duration > 0 THEN Duration END), 0)::BIGINT AS moving_ms
FROM rides GROUP BY VehicleNumber"""
FINITE = "prev_seq IS NOT NULL AND Lines IS NOT NULL AND isfinite(Speed) AND Duration > 0"
LINE_SPEED_PROFILE = RIDES + f"""
SELECT Lines, count(*) AS segments, avg(Speed) AS mean_kmh, max(Speed) AS max_kmh
FROM rides WHERE {FINITE} GROUP BY Lines"""
LINE_HOURLY_SPEED = RIDES + f"""
SELECT Lines, to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour, count(*) AS segments,
       avg(Speed) AS mean_kmh, max(Speed) AS max_kmh
FROM rides WHERE {FINITE} GROUP BY ALL"""
SILENT_VEHICLES = "WITH " + FIX_TIMES + """
SELECT s.VehicleNumber, s.vehicle_type, s.seq, s.arrival_ts,
       floor((epoch_us((SELECT max(arrival_ts) FROM pings)) - epoch_us(s.arrival_ts)) / 1000)::BIGINT AS silent_ms
FROM vehicle_state s WHERE s.VehicleNumber NOT IN (SELECT VehicleNumber FROM parts)"""
STALE_FIX_REPORT = RIDES + """
SELECT VehicleNumber, count(*) FILTER (WHERE Duration < 0) AS stale,
       min(Duration) FILTER (WHERE Duration < 0) AS worst_ms, count(*) AS segments
FROM rides WHERE prev_seq IS NOT NULL GROUP BY VehicleNumber
HAVING count(*) FILTER (WHERE Duration < 0) > 0"""
REPEATED_FIX_REPORT = RIDES + """
SELECT VehicleNumber, count(*) FILTER (WHERE Time = prev_Time AND Lat = prev_Lat AND Lon = prev_Lon) AS repeats,
       count(*) AS segments
FROM rides WHERE prev_seq IS NOT NULL GROUP BY VehicleNumber
HAVING count(*) FILTER (WHERE Time = prev_Time AND Lat = prev_Lat AND Lon = prev_Lon) > 0"""
SPEED_KIND_COUNTS = RIDES + """
SELECT vehicle_type,
  CASE WHEN prev_seq IS NULL THEN 'first' WHEN isnan(Speed) THEN 'nan' WHEN Speed = 'Infinity'::DOUBLE THEN 'infinity'
       WHEN Speed = 0 THEN 'zero' WHEN Speed < 0 THEN 'negative' ELSE 'positive' END AS kind,
  count(*) AS rides
FROM rides WHERE has_next GROUP BY ALL"""
STOP_DWELLS = RIDES + """,
runs AS (
  SELECT *, max(CASE WHEN prev_seq IS NULL OR Lat <> prev_Lat OR Lon <> prev_Lon THEN seq END)
              OVER (PARTITION BY VehicleNumber ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_seq
  FROM rides
)
SELECT VehicleNumber, first_seq, max(seq) AS last_seq, count(*) AS pings,
       arg_min(Lat, seq) AS Lat, arg_min(Lon, seq) AS Lon,
       arg_max(fix_ms, seq) - arg_min(fix_ms, seq) AS dwell_ms
FROM runs GROUP BY VehicleNumber, first_seq HAVING count(*) >= 2"""
TUMBLING_PANES = "WITH " + FIX_TIMES + """
SELECT VehicleNumber,
       to_timestamp(floor(epoch_us(arrival_ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(arrival_ts) / 10000000) * 10 + 10) AS window_end,
       count(*) AS pings, list_sort(list(seq)) AS seqs
FROM parts GROUP BY ALL"""

GPS_GAPS = """
SELECT VehicleNumber, seq, prev_seq, gap_ms FROM (
  SELECT VehicleNumber, seq, lag(seq) OVER s AS prev_seq,
         floor((epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER s)) / 1000)::BIGINT AS gap_ms,
         epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER s) AS gap_us
  FROM pings WINDOW s AS (PARTITION BY VehicleNumber ORDER BY seq))
WHERE gap_us > 60000000"""
VEHICLE_DUTIES = """
WITH starts AS (
  SELECT *, CASE WHEN lag(seq) OVER s IS NULL
                   OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER s) > 300000000 THEN seq END AS start_seq
  FROM pings WINDOW s AS (PARTITION BY VehicleNumber ORDER BY seq)
), duties AS (
  SELECT *, max(start_seq) OVER (PARTITION BY VehicleNumber ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_seq
  FROM starts
)
SELECT VehicleNumber, first_seq, min(arrival_ts) AS start_ts, max(arrival_ts) AS end_ts, count(*) AS pings,
       list_sort(list(DISTINCT Lines) FILTER (WHERE Lines IS NOT NULL)) AS lines
FROM duties GROUP BY VehicleNumber, first_seq"""
HOURLY_FLEET_ACTIVITY = """
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour, vehicle_type,
       count(*) AS pings, count(DISTINCT VehicleNumber) AS vehicles
FROM pings GROUP BY ALL"""
LINE_VEHICLE_COUNTS = """
SELECT Lines, count(*) AS pings, count(DISTINCT VehicleNumber) AS vehicles, count(DISTINCT Brigade) AS brigades
FROM pings WHERE Lines IS NOT NULL GROUP BY Lines"""
VEHICLE_SERIES = """
SELECT VehicleNumber, count(*) AS pings, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(arrival_ts, seq) AS first_arrival, arg_max(arrival_ts, seq) AS last_arrival,
       list_sort(list(DISTINCT Lines) FILTER (WHERE Lines IS NOT NULL)) AS lines
FROM pings GROUP BY VehicleNumber"""
ROUTE_TOPIC = """
SELECT p.seq, p.vehicle_type, k.topic FROM pings p LEFT JOIN vehicle_kinds k USING (vehicle_type)"""
NUMERIC_CODE = r"""
SELECT code, CASE WHEN regexp_full_match(code, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN try_cast(code AS DOUBLE) END AS value
FROM (SELECT Lines AS code FROM pings UNION SELECT Brigade FROM pings) WHERE code IS NOT NULL"""
DROP_EMPTY = """
SELECT topic, "partition", "offset", key, value, arrival_ts FROM messages
WHERE value IS NOT NULL AND length(value) > 0"""
MESSAGE_SOURCE = """
SELECT topic, "partition", "offset", key, value, arrival_ts,
       row_number() OVER (ORDER BY arrival_ts, "partition", "offset", topic) AS arrival_rank
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)"""
DEDUPE_MESSAGES = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, arrival_ts
FROM messages"""
OUT_OF_ORDER_ARRIVALS = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
m AS (
  SELECT topic, "partition", epoch_us(arrival_ts) AS a,
         max(epoch_us(arrival_ts)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM r
)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE a < earlier) AS late,
       coalesce(max(floor(earlier / 1000) - floor(a / 1000)) FILTER (WHERE a < earlier), 0)::BIGINT AS max_lateness_ms
FROM m GROUP BY ALL"""
RESENT_VALUES = r"""
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
SELECT value, count(*) AS records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM r WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\s*') AND value <> 'null'
GROUP BY value HAVING count(*) >= 2"""

# Distinct topic records classified as skipped, rejected (first reason) or valid, with the ride
# fields. DuckDB raises on malformed JSON, hence the try() guards.
DECODED = r"""
WITH records AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
typed AS (
  SELECT records.*,
    value IS NULL OR regexp_full_match(value, '\s*') OR value = 'null' AS skipped,
    coalesce(json_valid(value), false) AND try(json_type(value)) = 'OBJECT' AS is_object,
    try(json_type(value, '$.Lines')) AS t_lines, try(json_type(value, '$.Lon')) AS t_lon,
    try(json_type(value, '$.VehicleNumber')) AS t_vehicle, try(json_type(value, '$.Time')) AS t_time,
    try(json_type(value, '$.Lat')) AS t_lat, try(json_type(value, '$.Brigade')) AS t_brigade,
    try(json_type(value, '$.Speed')) AS t_speed,
    try(json_extract_string(value, '$.Time')) AS time_text
  FROM records
),
classified AS (
  SELECT typed.*,
    CASE WHEN skipped THEN NULL
         WHEN NOT is_object THEN 'not_json'
         WHEN t_lines IS NULL OR t_lon IS NULL OR t_vehicle IS NULL OR t_time IS NULL OR t_lat IS NULL
              OR t_brigade IS NULL THEN 'missing_field'
         WHEN t_vehicle <> 'VARCHAR' OR t_time <> 'VARCHAR' OR t_brigade <> 'VARCHAR'
              OR t_lines NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              OR t_lon NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
              OR t_lat NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'bad_type'
         WHEN NOT regexp_full_match(time_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,9})?')
              OR try_strptime(split_part(time_text, '.', 1), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reason
  FROM typed
),
decoded AS (
  SELECT classified.*,
    CASE WHEN skipped THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'valid' END AS status,
    try(json_extract_string(value, '$.Lines')) AS Lines,
    try(json_extract(value, '$.Lon')::DOUBLE) AS Lon,
    try(json_extract_string(value, '$.VehicleNumber')) AS VehicleNumber,
    time_text AS Time,
    try(json_extract(value, '$.Lat')::DOUBLE) AS Lat,
    try(json_extract_string(value, '$.Brigade')) AS Brigade,
    CASE WHEN t_speed IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN try(json_extract(value, '$.Speed')::DOUBLE)
         ELSE 1.11 END AS Speed,
    epoch_ms(try_strptime(split_part(time_text, '.', 1), '%Y-%m-%d %H:%M:%S'))
      + coalesce(try_cast(rpad(left(nullif(split_part(time_text, '.', 2), ''), 3), 3, '0') AS BIGINT), 0) AS fix_ms
  FROM classified
)
"""

EXTRACT_RIDES = DECODED + """
SELECT topic, "partition", "offset", arrival_ts, Lines, Lon, VehicleNumber, Time, Lat, Brigade, Speed
FROM decoded WHERE status = 'valid'"""
MESSAGE_QUARANTINE = DECODED + """
SELECT topic, "partition", "offset", value, reason FROM decoded WHERE status = 'rejected'"""
PARSE_MESSAGES = DECODED + """
SELECT topic, "partition", "offset", is_object AS parsed FROM decoded WHERE NOT skipped"""
MESSAGE_FIELD_PROFILE = DECODED + """,
objects AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n_objects FROM typed WHERE is_object),
named AS (SELECT *, unnest(list_distinct(json_keys(value))) AS field FROM objects),
members AS (SELECT *, json_type(value, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS t FROM named)
SELECT topic, field,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records, n_objects AS objects, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM members GROUP BY topic, field, json_type, n_objects"""
MESSAGE_TOPIC_SUMMARY = DECODED + """,
landed AS (SELECT topic, count(*) AS n_rows FROM messages GROUP BY topic)
SELECT topic, n_rows AS "rows", count(*) AS records, n_rows - count(*) AS landed_twice,
       count(*) FILTER (WHERE status = 'skipped') AS skipped, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(DISTINCT VehicleNumber) FILTER (WHERE status = 'valid') AS vehicles
FROM decoded JOIN landed USING (topic) GROUP BY topic, n_rows"""
BUSIEST_VEHICLES = DECODED + """
SELECT row_number() OVER (ORDER BY rides DESC, VehicleNumber)::INTEGER AS rank, VehicleNumber, rides
FROM (SELECT VehicleNumber, count(*) AS rides FROM decoded WHERE status = 'valid' GROUP BY VehicleNumber)
ORDER BY rides DESC, VehicleNumber LIMIT 10"""
# Valid topic rides paired per vehicle in arrival order, with their speed.
VALID_RIDES = "SELECT * FROM decoded WHERE status = 'valid'"
PAIRED_RIDES = r""",
paired AS (
  SELECT rides_in_order.*,
    lag(Lat) OVER s AS prev_Lat, lag(Lon) OVER s AS prev_Lon, lag(fix_ms) OVER s AS prev_fix_ms,
    lag("offset") OVER s IS NOT NULL AS has_prev, lead("offset") OVER s IS NULL AS is_last
  FROM rides_in_order
  WINDOW s AS (PARTITION BY VehicleNumber ORDER BY arrival_ts, "partition", "offset", topic)
),
measured AS (
  SELECT paired.*,
    6371000.0 * (2 * atan2(sqrt(
      sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2)),
      sqrt(1 - (sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2))))) AS d,
    fix_ms - prev_fix_ms AS t
  FROM paired
),
message_rides AS (
  SELECT measured.*,
    CASE WHEN NOT has_prev THEN 1.234::DOUBLE
         WHEN t = 0 THEN CASE WHEN d = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
         ELSE (d / 1000.0::DOUBLE) / (t::DOUBLE / 3600000.0::DOUBLE) END AS ride_speed
  FROM measured
)
"""
MESSAGE_RIDES = f"{DECODED}, rides_in_order AS ({VALID_RIDES}){PAIRED_RIDES}"
LAST_POSITIONS = """
SELECT VehicleNumber, topic, "partition", "offset", arrival_ts, Lines, Brigade, Lon, Lat, Time, ride_speed AS Speed
FROM message_rides WHERE is_last"""
LATEST_POSITIONS_FROM_MESSAGES = MESSAGE_RIDES + LAST_POSITIONS
FLEET_POSITIONS_AS_OF = f"""{DECODED}, rides_in_order AS (
  {VALID_RIDES} AND epoch_us(arrival_ts) <= epoch_us(TIMESTAMPTZ '2026-03-02 07:00:00+00')
){PAIRED_RIDES}{LAST_POSITIONS}"""
CONGESTION_MAP = MESSAGE_RIDES + """
SELECT to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour,
       floor(Lat * 200)::BIGINT AS cell_lat, floor(Lon * 200)::BIGINT AS cell_lon, count(*) AS segments,
       count(DISTINCT VehicleNumber) AS vehicles, sum(d) / 1000 / (sum(t) / 3600000) AS mean_kmh
FROM message_rides WHERE has_prev AND t > 0 AND ride_speed <= 120 GROUP BY ALL"""


def _numeric(code: str) -> str:
    """SQL for a route or duty code read as a number where it is one."""
    return (f"CASE WHEN regexp_full_match({code}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({code} AS DOUBLE) END")


# Speed-table rows without their row id and write time (both open), for tests.
SPEED_IN_DELIVERY_ORDER_WITHOUT_IDS = f"""{DECODED},
delivered AS (
  SELECT * REPLACE (max(arrival_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival_ts) FROM decoded
),
rides_in_order AS (SELECT * FROM delivered WHERE status = 'valid'){PAIRED_RIDES}
SELECT {_numeric("Lines")} AS Lines, Lon, VehicleNumber, Lat, {_numeric("Brigade")} AS Brigade,
       ride_speed AS Speed, topic, "partition", "offset", arrival_ts AS delivered_ts
FROM message_rides WHERE NOT is_last"""
SPEED_TABLE_FROM_MESSAGES_WITHOUT_IDS = MESSAGE_RIDES + f"""
SELECT {_numeric("Lines")} AS Lines, Lon, VehicleNumber, Lat, {_numeric("Brigade")} AS Brigade,
       ride_speed AS Speed, topic, "partition", "offset"
FROM message_rides WHERE NOT is_last"""
SPEED_TABLE_FROM_PINGS_WITHOUT_IDS = RIDES + f"""
SELECT {_numeric("Lines")} AS Lines, Lon, VehicleNumber, Lat, {_numeric("Brigade")} AS Brigade, Speed, seq
FROM rides WHERE has_next"""
SPEED_ROWS_WITHOUT_IDS = f"""
SELECT {_numeric("Lines")} AS Lines, Lon, VehicleNumber, Lat, {_numeric("Brigade")} AS Brigade, Speed, seq
FROM vehicle_state"""
POSITION_ARCHIVE_WITHOUT_IDS = DECODED + """
SELECT Lines, Lon, VehicleNumber, Time, Lat, Brigade, topic, "partition", "offset"
FROM decoded WHERE status = 'valid'"""
POSITION_ROWS_WITHOUT_IDS = "SELECT Lines, Lon, VehicleNumber, Time, Lat, Brigade, seq FROM pings"

# Distinct snapshots with their result array's length (NULL when the body has no result array).
SNAPSHOT_RESULTS = r"""
WITH snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM snapshots),
scanned AS (
  SELECT snaps.*,
    coalesce(json_valid(body), false) AND try(json_type(body)) = 'OBJECT'
      AND try(json_type(body, '$.result')) = 'ARRAY' AS has_result
  FROM snaps
),
sized AS (
  SELECT scanned.*, CASE WHEN has_result THEN json_array_length(body, '$.result')::INTEGER END AS elements
  FROM scanned
)
"""
SNAPSHOT_SCAN = SNAPSHOT_RESULTS + """
SELECT snapshot_id, vehicle_type, fetched_at, has_result, elements FROM sized"""
SELECT_VEHICLE_TYPE = "SELECT snapshot_id, vehicle_type, fetched_at, body FROM snapshots WHERE vehicle_type = 2"
# Every element of every usable snapshot, with its JSON types and whether it is kept.
SNAPSHOT_ELEMENTS = SNAPSHOT_RESULTS + r""",
items AS (
  SELECT snapshot_id, vehicle_type, fetched_at, pos::INTEGER AS pos,
         json_extract(body, '$.result[' || pos || ']') AS e
  FROM sized, range(coalesce(elements, 0)) AS r(pos)
  WHERE has_result
),
typed AS (
  SELECT items.*, json_type(e) AS t, json_type(e, '$.Lines') AS t_lines, json_type(e, '$.Lon') AS t_lon,
         json_type(e, '$.VehicleNumber') AS t_vehicle, json_type(e, '$.Time') AS t_time,
         json_type(e, '$.Lat') AS t_lat, json_type(e, '$.Brigade') AS t_brigade,
         json_extract_string(e, '$.Time') AS time_text
  FROM items
),
elements AS (
  SELECT typed.*,
    t = 'OBJECT' AND t_vehicle = 'VARCHAR' AND t_time = 'VARCHAR' AND t_brigade = 'VARCHAR'
      AND t_lines IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      AND t_lon IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') AND t_lat IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,9})?')
      AND try_strptime(split_part(time_text, '.', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS kept,
    json_extract_string(e, '$.Lines') AS Lines, json_extract(e, '$.Lon')::DOUBLE AS Lon,
    json_extract_string(e, '$.VehicleNumber') AS VehicleNumber, time_text AS Time,
    json_extract(e, '$.Lat')::DOUBLE AS Lat, json_extract_string(e, '$.Brigade') AS Brigade
  FROM typed
)
"""
EXPLODE_SNAPSHOT = SNAPSHOT_ELEMENTS + """
SELECT snapshot_id, vehicle_type, fetched_at, pos, Lines, Lon, VehicleNumber, Time, Lat, Brigade
FROM elements WHERE kept"""
IN_SERVICE = SNAPSHOT_ELEMENTS + """,
in_service AS (
  SELECT * FROM elements
  WHERE kept AND epoch(fetched_at) - epoch(try_strptime(split_part(Time, '.', 1), '%Y-%m-%d %H:%M:%S')) + 3600 <= 300
)"""
LINE_SPACING = IN_SERVICE + """,
placed AS (
  SELECT DISTINCT ON (snapshot_id, VehicleNumber) * FROM in_service ORDER BY snapshot_id, VehicleNumber, pos DESC
),
pairs AS (
  SELECT a.snapshot_id, a.fetched_at, a.VehicleNumber, a.Lines, b.VehicleNumber AS other,
         pow(sin(radians(a.Lat - b.Lat) / 2), 2)
         + cos(radians(a.Lat)) * cos(radians(b.Lat)) * pow(sin(radians(a.Lon - b.Lon) / 2), 2) AS h
  FROM placed a JOIN placed b ON a.snapshot_id = b.snapshot_id AND a.Lines = b.Lines AND a.VehicleNumber <> b.VehicleNumber
)
SELECT snapshot_id, fetched_at, VehicleNumber, Lines, count(*) + 1 AS line_vehicles,
       arg_min(other, (h, other)) AS nearest_vehicle, 2 * 6371000.0 * atan2(sqrt(min(h)), sqrt(1 - min(h))) AS distance_m
FROM pairs GROUP BY ALL"""
PEAK_VEHICLES_BY_LINE = IN_SERVICE + """,
minutes AS (
  SELECT vehicle_type, Lines, to_timestamp(floor(epoch(fetched_at) / 60) * 60) AS minute, count(DISTINCT VehicleNumber) AS n
  FROM in_service GROUP BY ALL
),
fleets AS (SELECT vehicle_type, Lines, count(DISTINCT VehicleNumber) AS vehicles FROM in_service GROUP BY ALL)
SELECT vehicle_type, Lines, max(n) AS peak_vehicles, arg_min(minute, (-n, minute)) AS peak_minute, any_value(vehicles) AS vehicles
FROM minutes JOIN fleets USING (vehicle_type, Lines) GROUP BY vehicle_type, Lines"""
SNAPSHOT_FLEET_COUNTS = SNAPSHOT_ELEMENTS + """
SELECT s.snapshot_id, s.vehicle_type, s.fetched_at, s.elements,
       coalesce(count(*) FILTER (WHERE kept), 0)::INTEGER AS kept,
       (s.elements - coalesce(count(*) FILTER (WHERE kept), 0))::INTEGER AS rejected,
       coalesce(count(DISTINCT VehicleNumber) FILTER (WHERE kept), 0)::INTEGER AS vehicles
FROM sized s LEFT JOIN elements USING (snapshot_id)
WHERE s.has_result GROUP BY s.snapshot_id, s.vehicle_type, s.fetched_at, s.elements"""

SNAPSHOT_SPEED_TABLE_WITHOUT_IDS = SNAPSHOT_ELEMENTS + r""",
kept_pings AS (
  SELECT elements.*,
    epoch_ms(try_strptime(split_part(Time, '.', 1), '%Y-%m-%d %H:%M:%S'))
      + coalesce(try_cast(rpad(left(nullif(split_part(Time, '.', 2), ''), 3), 3, '0') AS BIGINT), 0) AS fix_ms
  FROM elements WHERE kept
),
paired AS (
  SELECT kept_pings.*, lag(Lat) OVER s AS prev_Lat, lag(Lon) OVER s AS prev_Lon, lag(fix_ms) OVER s AS prev_fix_ms,
         lag(pos) OVER s IS NOT NULL AS has_prev, lead(pos) OVER s IS NOT NULL AS has_next
  FROM kept_pings WINDOW s AS (PARTITION BY VehicleNumber ORDER BY snapshot_id, pos)
),
measured AS (
  SELECT paired.*,
    6371000.0 * (2 * atan2(sqrt(
      sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2)),
      sqrt(1 - (sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2))))) AS dist_m,
    fix_ms - prev_fix_ms AS dur_ms
  FROM paired
)
SELECT """ + _numeric("Lines") + """ AS Lines, Lon, VehicleNumber, Lat, """ + _numeric("Brigade") + """ AS Brigade,
  CASE WHEN NOT has_prev THEN 1.234::DOUBLE
       WHEN dur_ms = 0 THEN CASE WHEN dist_m = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
       ELSE (dist_m / 1000.0::DOUBLE) / (dur_ms::DOUBLE / 3600000.0::DOUBLE) END AS Speed,
  snapshot_id, pos
FROM measured WHERE has_next"""

PARSE_FIX_TIME = r"""
SELECT seq, Time,
  CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,9})?')
    THEN try_strptime(split_part(Time, '.', 1), '%Y-%m-%d %H:%M:%S')
         + to_microseconds(coalesce(try_cast(rpad(left(nullif(split_part(Time, '.', 2), ''), 6), 6, '0') AS BIGINT), 0))
  END AS fix_ts
FROM pings"""

# Saved rows as ping 0 of each series, followed by the vehicle's taking-part pings.
RESUMED = "WITH " + FIX_TIMES + r""",
saved AS (
  SELECT seq, vehicle_type, Lines, Lon, VehicleNumber, Time, Lat, Brigade, arrival_ts, Speed AS saved_speed, true AS is_saved,
    CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,9})?')
      THEN epoch_ms(try_strptime(split_part(Time, '.', 1), '%Y-%m-%d %H:%M:%S'))
           + coalesce(try_cast(rpad(left(nullif(split_part(Time, '.', 2), ''), 3), 3, '0') AS BIGINT), 0)
    END AS fix_ms
  FROM vehicle_state
),
series AS (
  SELECT seq, vehicle_type, Lines, Lon, VehicleNumber, Time, Lat, Brigade, arrival_ts, NULL::DOUBLE AS saved_speed,
         false AS is_saved, fix_ms FROM parts
  UNION ALL SELECT * FROM saved
),
paired AS (
  SELECT series.*, lag(seq) OVER s AS prev_seq, lag(Lat) OVER s AS prev_Lat, lag(Lon) OVER s AS prev_Lon,
         lag(fix_ms) OVER s AS prev_fix_ms, lead(seq) OVER s IS NOT NULL AS has_next
  FROM series WINDOW s AS (PARTITION BY VehicleNumber ORDER BY seq)
),
measured AS (
  SELECT paired.*,
    6371000.0 * (2 * atan2(sqrt(
      sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2)),
      sqrt(1 - (sin(radians(Lat - prev_Lat) / 2) * sin(radians(Lat - prev_Lat) / 2)
      + cos(radians(Lat)) * cos(radians(prev_Lat)) * sin(radians(Lon - prev_Lon) / 2) * sin(radians(Lon - prev_Lon) / 2))))) AS d,
    fix_ms - prev_fix_ms AS t
  FROM paired
),
resumed AS (
  SELECT measured.*,
    CASE WHEN is_saved THEN saved_speed
         WHEN prev_seq IS NULL THEN 1.234::DOUBLE
         WHEN t = 0 THEN CASE WHEN d = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
         ELSE (d / 1000.0::DOUBLE) / (t::DOUBLE / 3600000.0::DOUBLE) END AS Speed
  FROM measured
)
"""
SPEED_FROM_PINGS_RESUMED = RESUMED + f"SELECT {RIDE_COLUMNS} FROM resumed WHERE has_next"
LATEST_STATE_UPSERT = RESUMED + """
SELECT VehicleNumber, vehicle_type, Lines, Lon, Time, Lat, Brigade, Speed, seq, arrival_ts
FROM resumed WHERE NOT has_next"""
VEHICLE_TRAJECTORIES = "WITH " + FIX_TIMES + """
SELECT VehicleNumber, count(*) AS points_n,
       list({'seq': seq, 'Time': Time, 'Lat': Lat, 'Lon': Lon} ORDER BY seq) AS points
FROM parts GROUP BY VehicleNumber"""

ORACLES = {
    "delayed_emit": DELAYED_EMIT,
    "ping_speed": PING_SPEED,
    "latest_state": LATEST_STATE,
    "previous_ping": PREVIOUS_PING,
    "segment_metrics": SEGMENT_METRICS,
    "haversine_m": HAVERSINE_M,
    "duration_ms": DURATION_MS,
    "speed_kmh": SPEED_KMH,
    "speed_outliers": SPEED_OUTLIERS,
    "vehicle_distance_totals": VEHICLE_DISTANCE_TOTALS,
    "line_speed_profile": LINE_SPEED_PROFILE,
    "stale_fix_report": STALE_FIX_REPORT,
    "line_hourly_speed": LINE_HOURLY_SPEED,
    "silent_vehicles": SILENT_VEHICLES,
    "repeated_fix_report": REPEATED_FIX_REPORT,
    "speed_kind_counts": SPEED_KIND_COUNTS,
    "stop_dwells": STOP_DWELLS,
    "tumbling_panes": TUMBLING_PANES,
    "gps_gaps": GPS_GAPS,
    "vehicle_duties": VEHICLE_DUTIES,
    "hourly_fleet_activity": HOURLY_FLEET_ACTIVITY,
    "line_vehicle_counts": LINE_VEHICLE_COUNTS,
    "vehicle_series": VEHICLE_SERIES,
    "route_topic": ROUTE_TOPIC,
    "numeric_code": NUMERIC_CODE,
    "drop_empty": DROP_EMPTY,
    "snapshot_scan": SNAPSHOT_SCAN,
    "select_vehicle_type": SELECT_VEHICLE_TYPE,
    "explode_snapshot": EXPLODE_SNAPSHOT,
    "snapshot_fleet_counts": SNAPSHOT_FLEET_COUNTS,
    "parse_fix_time": PARSE_FIX_TIME,
    "speed_from_pings_resumed": SPEED_FROM_PINGS_RESUMED,
    "latest_state_upsert": LATEST_STATE_UPSERT,
    "vehicle_trajectories": VEHICLE_TRAJECTORIES,
    "extract_rides": EXTRACT_RIDES,
    "message_quarantine": MESSAGE_QUARANTINE,
    "parse_messages": PARSE_MESSAGES,
    "message_topic_summary": MESSAGE_TOPIC_SUMMARY,
    "message_field_profile": MESSAGE_FIELD_PROFILE,
    "busiest_vehicles": BUSIEST_VEHICLES,
    "latest_positions_from_messages": LATEST_POSITIONS_FROM_MESSAGES,
    "fleet_positions_as_of": FLEET_POSITIONS_AS_OF,
    "congestion_map": CONGESTION_MAP,
    "line_spacing": LINE_SPACING,
    "peak_vehicles_by_line": PEAK_VEHICLES_BY_LINE,
    "dedupe_messages": DEDUPE_MESSAGES,
    "message_source": MESSAGE_SOURCE,
    "out_of_order_arrivals": OUT_OF_ORDER_ARRIVALS,
    "resent_values": RESENT_VALUES,
}


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return dict(ORACLES)
