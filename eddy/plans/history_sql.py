"""Reference SQL (DuckDB dialect) for the history, incident and correction jobs."""

from eddy.plans.gateway_sql import USER_DEFINED_SINK_SQL
from eddy.plans.sensors_sql import READINGS, SENSOR_EVENT_WINDOW_MIN_SQL, SENSOR_JUMP_ALERTS_SQL, SENSOR_LATENESS_STATUS_SQL, SENSOR_TUMBLING_MIN_SQL

SENSOR_HISTORY_LOAD_SQL = f"""
WITH {READINGS},
files AS ({USER_DEFINED_SINK_SQL}),
landed AS (SELECT DISTINCT file_name, line_no, landed_at FROM sensor_files),
feeds AS (
    SELECT sensor_id, event_time, temperature, msg_time AS arrival FROM readings
    UNION ALL
    SELECT sensor_id, make_timestamp(event_seconds * 1000000), temperature, landed_at FROM files JOIN landed USING (file_name, line_no)
)
SELECT sensor_id, event_time, temperature + 0.0 AS temperature, min(arrival) AS first_arrival, count(*) AS copies
FROM feeds GROUP BY sensor_id, event_time, temperature + 0.0
"""

SENSOR_FLEET_STATUS_SQL = f"""
WITH h AS ({SENSOR_HISTORY_LOAD_SQL}),
s AS (SELECT sensor_id, count(*) AS n, min(event_time) AS a, max(event_time) AS b FROM h GROUP BY sensor_id)
SELECT coalesce(t.sensor, s.sensor_id) AS sensor,
       CASE WHEN s.n IS NULL THEN 'silent' WHEN t.sensor IS NULL THEN 'unregistered' ELSE 'active' END AS status,
       coalesce(s.n, 0) AS n_readings, s.a AS first_event_time, s.b AS last_event_time
FROM temperature_board t FULL OUTER JOIN s ON t.sensor = s.sensor_id
"""

SENSOR_INCIDENTS_SQL = f"""
WITH j AS ({SENSOR_JUMP_ALERTS_SQL}),
times AS (SELECT DISTINCT msg_partition, msg_offset, msg_time FROM sensor_messages),
a AS (SELECT regexp_replace(sensor_id, '-[^-]*$', '') AS line, * FROM j JOIN times USING (msg_partition, msg_offset)),
b AS (SELECT *, msg_time - lag(msg_time) OVER (PARTITION BY line ORDER BY msg_time) > INTERVAL 10 SECOND AS apart FROM a),
c AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY line ORDER BY msg_time) AS incident FROM b)
SELECT line, min(msg_time) AS started_at, max(msg_time) AS ended_at, count(*) AS n_alerts, count(DISTINCT sensor_id) AS n_sensors,
       max(abs(temperature - previous_temperature)) AS max_jump
FROM c GROUP BY line, incident
"""

SENSOR_WINDOW_CORRECTIONS_SQL = f"""
WITH p AS ({SENSOR_EVENT_WINDOW_MIN_SQL}), f AS ({SENSOR_TUMBLING_MIN_SQL}), s AS ({SENSOR_LATENESS_STATUS_SQL}),
late AS (SELECT sensor_id, window_start, count(*) AS n_late FROM s WHERE status = 'too_late' GROUP BY ALL)
SELECT f.sensor_id, f.window_start, CASE WHEN p.sensor_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       p.min_temperature AS published_min_temperature, p.last_event_time AS published_last_event_time,
       f.min_temperature, f.last_event_time, coalesce(n_late, 0) AS n_late
FROM f LEFT JOIN p USING (sensor_id, window_start) LEFT JOIN late USING (sensor_id, window_start)
WHERE p.sensor_id IS NULL OR p.min_temperature IS DISTINCT FROM f.min_temperature OR p.last_event_time IS DISTINCT FROM f.last_event_time
"""
