"""Reference SQL (DuckDB dialect) stating what the sensor-bus jobs return.

Each constant is a complete query over a view named ``sensor_messages``;
the tests run it in DuckDB and compare it with the Spark job of the same
name.  ``READINGS`` is the shared parse step.
"""

# Parse every record: decode, split at commas, strip characters up to U+0020
# around fields 2 and 3, validate, cast.
READINGS = r"""
decoded AS (
    SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value,
           try(decode(msg_value)) AS line
    FROM sensor_messages
),
split AS (
    SELECT *, string_split(line, ',') AS f FROM decoded
),
fields AS (
    SELECT *,
           f[1] AS raw_id,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM split
),
checked AS (
    SELECT *,
           CASE
               WHEN msg_value IS NULL THEN 'null'
               WHEN line IS NULL THEN 'encoding'
               WHEN len(f) < 3 THEN 'fields'
               WHEN NOT coalesce(regexp_full_match(t2, '[+-]?0*[0-9]{1,10}'), false)
                    OR (t2 LIKE '-%' AND TRY_CAST(t2 AS HUGEINT) <> 0) THEN 'time'
               WHEN NOT coalesce(regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                 OR t3 IN ('NaN', 'Infinity', '-Infinity'), false) THEN 'temperature'
           END AS reason
    FROM fields
),
parsed AS (
    SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value, line, raw_id, reason,
           reason IS NULL AS valid,
           CASE WHEN reason IS NULL THEN regexp_replace(raw_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS sensor_id,
           CASE WHEN reason IS NULL THEN CAST(t2 AS BIGINT) END AS epoch,
           CASE WHEN reason IS NULL THEN make_timestamp(CAST(t2 AS BIGINT) * 1000000) END AS event_time,
           CASE WHEN reason IS NULL THEN CAST(t3 AS DOUBLE) END AS temperature
    FROM checked
),
readings AS (
    SELECT * FROM parsed WHERE valid
)
"""

# Java-style text of a double for values whose magnitude is 0 or in
# [0.001, 10^7), plus the three non-finite spellings.
DOUBLE_TEXT = """
CASE WHEN isnan({x}) THEN 'NaN'
     WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity'
     WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity'
     ELSE CAST({x} AS VARCHAR) END
"""

ARRIVAL = "msg_time, msg_partition, msg_offset"

PARSE_SENSOR_LINES_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, msg_time, sensor_id, event_time, temperature, valid FROM parsed
"""

SENSOR_PARSE_QUARANTINE_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, msg_time, msg_value AS raw_value, reason FROM parsed WHERE NOT valid
"""

SENSOR_TRIPLES_SQL = f"""
WITH {READINGS}
SELECT sensor_id, temperature, event_time, msg_partition, msg_offset FROM readings
"""

RENDER_READINGS_POSITIONAL_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset,
       'SensorReading(' || sensor_id || ',' || CAST(epoch AS VARCHAR) || ',' || {DOUBLE_TEXT.format(x='temperature')} || ')' AS line
FROM readings
"""

SENSOR_TOPIC_READ_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, msg_time, line FROM parsed
"""

SENSOR_TOPIC_FROM_TIMESTAMP_SQL = f"""
WITH {READINGS},
starts AS (
    SELECT msg_partition, min(msg_offset) AS first_offset FROM parsed
    WHERE msg_time >= TIMESTAMPTZ '2024-05-06 11:00:00+00' GROUP BY msg_partition
)
SELECT p.msg_partition, p.msg_offset, p.msg_time, p.line
FROM parsed p JOIN starts s ON p.msg_partition = s.msg_partition AND p.msg_offset >= s.first_offset
"""

SENSOR_TOPIC_REFORMAT_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset,
       'SensorReading(' || raw_id || ',' || CAST(epoch AS VARCHAR) || ',' || {DOUBLE_TEXT.format(x='temperature')} || ')' AS out_value
FROM readings
"""

SENSOR_HASH_LATEST_SQL = f"""
WITH {READINGS}
SELECT 'sensor_temperature' AS hash, sensor_id AS field,
       {DOUBLE_TEXT.format(x='arg_max(temperature, (msg_time, msg_partition, msg_offset))')} AS value
FROM readings GROUP BY sensor_id
"""

SENSOR_HASH_BY_TEMPERATURE_SQL = f"""
WITH {READINGS},
texts AS (SELECT *, {DOUBLE_TEXT.format(x='temperature')} AS t FROM readings)
SELECT 'sensor_temp' AS hash, t AS field, arg_max(sensor_id, (msg_time, msg_partition, msg_offset)) AS value
FROM texts GROUP BY t
"""

_MIN_NAN = "CASE WHEN bool_or(isnan(temperature)) THEN 'nan'::DOUBLE ELSE min(temperature) END"

SENSOR_TUMBLING_MIN_SQL = f"""
WITH {READINGS},
w AS (SELECT *, make_timestamp((epoch // 15) * 15 * 1000000) AS window_start FROM readings)
SELECT sensor_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
       {_MIN_NAN} AS min_temperature,
       arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS last_event_time,
       count(*) AS n_readings
FROM w GROUP BY sensor_id, window_start
"""

SENSOR_SLIDING_MIN_SQL = f"""
WITH {READINGS},
w AS (
    SELECT r.*, make_timestamp(((epoch // 5) - k) * 5 * 1000000) AS window_start
    FROM readings r, (VALUES (0), (1), (2)) AS ks(k)
)
SELECT sensor_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
       {_MIN_NAN} AS min_temperature,
       arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS last_event_time,
       count(*) AS n_readings
FROM w GROUP BY sensor_id, window_start
"""

SENSOR_SESSION_MIN_SQL = f"""
WITH {READINGS},
g AS (
    SELECT *, CASE WHEN lag(epoch) OVER (PARTITION BY sensor_id ORDER BY epoch, {ARRIVAL}) IS NULL
                     OR epoch - lag(epoch) OVER (PARTITION BY sensor_id ORDER BY epoch, {ARRIVAL}) > 5
                   THEN 1 ELSE 0 END AS is_start
    FROM readings
),
s AS (
    SELECT *, sum(is_start) OVER (PARTITION BY sensor_id ORDER BY epoch, {ARRIVAL}) AS session_no FROM g
)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 SECOND AS session_end,
       {_MIN_NAN} AS min_temperature,
       arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS last_event_time,
       count(*) AS n_readings
FROM s GROUP BY sensor_id, session_no
"""

SENSOR_COUNT_WINDOW_MIN_SQL = f"""
WITH {READINGS},
n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY {ARRIVAL}) - 1) // 10 AS window_index FROM readings)
SELECT sensor_id, window_index, {_MIN_NAN} AS min_temperature,
       arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS last_event_time
FROM n GROUP BY sensor_id, window_index HAVING count(*) = 10
"""

_STATUS = f"""
{READINGS},
wm AS (
    SELECT *, make_timestamp((epoch // 15) * 15 * 1000000) AS window_start,
           max(event_time) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS watermark
    FROM readings
),
st AS (
    SELECT *,
           CASE WHEN watermark IS NULL OR watermark < window_start + INTERVAL 14999 MILLISECOND THEN 'on_time'
                WHEN watermark < window_start + INTERVAL 29999 MILLISECOND THEN 'late_accepted'
                ELSE 'too_late' END AS status
    FROM wm
)
"""

SENSOR_LATENESS_STATUS_SQL = f"""
WITH {_STATUS}
SELECT msg_partition, msg_offset, sensor_id, event_time, window_start, watermark, status FROM st
"""

SENSOR_LATE_ROWS_SQL = f"""
WITH {_STATUS}
SELECT msg_partition, msg_offset, sensor_id, temperature, event_time FROM st WHERE status = 'too_late'
"""

SENSOR_EVENT_WINDOW_MIN_SQL = f"""
WITH {_STATUS}
SELECT sensor_id, window_start, window_start + INTERVAL 15 SECOND AS window_end,
       {_MIN_NAN} AS min_temperature,
       arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS last_event_time
FROM st WHERE status <> 'too_late' GROUP BY sensor_id, window_start
"""

SENSOR_LATE_UPDATES_SQL = f"""
WITH {_STATUS},
o AS (
    SELECT sensor_id, window_start, bool_or(isnan(temperature)) AS o_nan, min(temperature) AS o_min,
           arg_max(event_time, (msg_time, msg_partition, msg_offset)) AS o_last, count(*) AS o_n
    FROM st WHERE status = 'on_time' GROUP BY sensor_id, window_start
),
l AS (
    SELECT sensor_id, window_start, event_time,
           bool_or(isnan(temperature)) OVER w AS l_nan, min(temperature) OVER w AS l_min, count(*) OVER w AS l_n
    FROM st WHERE status = 'late_accepted'
    WINDOW w AS (PARTITION BY sensor_id, window_start ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, window_start, 1 AS emit_no, CASE WHEN o_nan THEN 'nan'::DOUBLE ELSE o_min END AS min_temperature,
       o_last AS last_event_time, o_n AS n_readings
FROM o
UNION ALL
SELECT l.sensor_id, l.window_start, l.l_n + CASE WHEN o.o_n IS NULL THEN 0 ELSE 1 END,
       CASE WHEN coalesce(o.o_nan, false) OR l.l_nan THEN 'nan'::DOUBLE ELSE least(coalesce(o.o_min, l.l_min), l.l_min) END,
       l.event_time, coalesce(o.o_n, 0) + l.l_n
FROM l LEFT JOIN o ON l.sensor_id = o.sensor_id AND l.window_start = o.window_start
"""

SENSOR_ASCENDING_VIOLATIONS_SQL = f"""
WITH {READINGS},
m AS (
    SELECT *, max(event_time) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM readings
)
SELECT msg_partition, msg_offset, sensor_id, event_time, mx AS max_earlier_event_time FROM m WHERE event_time < mx
"""

SENSOR_PREVIOUS_TIMESTAMP_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, sensor_id, event_time,
       lag(event_time) OVER (PARTITION BY sensor_id ORDER BY {ARRIVAL}) AS previous_event_time
FROM readings
"""

SENSOR_RECENT_HISTORY_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, sensor_id,
       list(temperature) OVER (PARTITION BY sensor_id ORDER BY {ARRIVAL} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
FROM readings
"""

SITE_LATEST_BY_SENSOR_SQL = f"""
WITH {READINGS},
latest AS (
    SELECT sensor_id, arg_max(temperature, (msg_time, msg_partition, msg_offset)) AS t FROM readings GROUP BY sensor_id
)
SELECT split_part(sensor_id, '-', 1) AS site, map_from_entries(list((sensor_id, t))) AS latest, count(*) AS n_sensors
FROM latest GROUP BY site
"""

SENSOR_LATEST_BY_EVENT_TIME_SQL = f"""
WITH {READINGS}
SELECT sensor_id,
       arg_max(event_time, (event_time, msg_time, msg_partition, msg_offset)) AS event_time,
       arg_max(temperature, (event_time, msg_time, msg_partition, msg_offset)) AS temperature,
       arg_max(msg_time, (event_time, msg_time, msg_partition, msg_offset)) AS msg_time
FROM readings GROUP BY sensor_id
"""

SENSOR_SILENCE_GAPS_SQL = f"""
WITH {READINGS},
d AS (SELECT DISTINCT sensor_id, epoch FROM readings),
g AS (SELECT sensor_id, lag(epoch) OVER (PARTITION BY sensor_id ORDER BY epoch) AS prev, epoch FROM d)
SELECT sensor_id, make_timestamp(prev * 1000000) AS gap_start, make_timestamp(epoch * 1000000) AS gap_end,
       epoch - prev AS gap_seconds
FROM g WHERE epoch - prev > 60
"""

SENSOR_READING_DEDUP_SQL = """
SELECT arg_min(msg_partition, (msg_time, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (msg_time, msg_partition, msg_offset)) AS msg_offset,
       min(msg_time) AS msg_time,
       any_value(msg_key) AS msg_key, msg_value, count(*) AS copies
FROM sensor_messages WHERE msg_value IS NOT NULL
GROUP BY msg_key, msg_value
"""

SENSOR_MINUTE_STATS_SQL = f"""
WITH kept_raw AS ({SENSOR_READING_DEDUP_SQL}),
{READINGS.replace('FROM sensor_messages', 'FROM kept_raw')}
SELECT sensor_id, make_timestamp((epoch // 60) * 60 * 1000000) AS window_start, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM readings WHERE isfinite(temperature)
GROUP BY sensor_id, window_start
"""

SENSOR_JUMP_ALERTS_SQL = f"""
WITH {READINGS},
p AS (
    SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY {ARRIVAL}) AS previous_temperature FROM readings
)
SELECT sensor_id, msg_partition, msg_offset, previous_temperature, temperature
FROM p WHERE abs(temperature - previous_temperature) > 10 AND NOT isnan(abs(temperature - previous_temperature))
"""

SENSOR_DEADBAND_ALERTS_SQL = f"""
WITH RECURSIVE {READINGS},
ordered AS (
    SELECT sensor_id, msg_partition, msg_offset, temperature,
           row_number() OVER (PARTITION BY sensor_id ORDER BY {ARRIVAL}) AS rn
    FROM readings
),
walk(sensor_id, rn, baseline, alerted, prev_baseline) AS (
    SELECT sensor_id, 0::BIGINT, 0.0::DOUBLE, false, NULL::DOUBLE FROM ordered GROUP BY sensor_id
    UNION ALL
    SELECT o.sensor_id, o.rn,
           CASE WHEN abs(o.temperature - w.baseline) > 10 AND NOT isnan(abs(o.temperature - w.baseline))
                THEN o.temperature ELSE w.baseline END,
           abs(o.temperature - w.baseline) > 10 AND NOT isnan(abs(o.temperature - w.baseline)),
           w.baseline
    FROM walk w JOIN ordered o ON o.sensor_id = w.sensor_id AND o.rn = w.rn + 1
)
SELECT o.sensor_id, o.msg_partition, o.msg_offset, w.prev_baseline AS baseline, o.temperature
FROM walk w JOIN ordered o ON o.sensor_id = w.sensor_id AND o.rn = w.rn
WHERE w.alerted
"""

SENSOR_BUS_INGEST_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, msg_time, sensor_id, event_time, temperature FROM readings
"""

USER_ROW_FUNCTION_SQL = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, sensor_id, split_part(sensor_id, '-', 1) AS site,
       temperature * (9.0 / 5.0) + 32.0 AS fahrenheit
FROM readings
"""

USER_KEYED_FOLD_SQL = f"""
WITH {READINGS}
SELECT sensor_id, msg_partition, msg_offset,
       CASE WHEN bool_or(isnan(temperature)) OVER w THEN 'nan'::DOUBLE ELSE min(temperature) OVER w END
           AS running_min_temperature,
       event_time AS last_event_time
FROM readings
WINDOW w AS (PARTITION BY sensor_id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

USER_STATE_MACHINE_SQL = SENSOR_DEADBAND_ALERTS_SQL

SENSOR_QUARANTINE_SUMMARY_SQL = f"""
WITH {READINGS}
SELECT date_trunc('hour', msg_time) AS hour, reason, count(*) AS n_records,
       min(msg_time) AS first_msg_time, max(msg_time) AS last_msg_time
FROM parsed WHERE NOT valid GROUP BY ALL
"""

SENSOR_LATE_SHARE_SQL = f"""
WITH {_STATUS}
SELECT sensor_id, date_trunc('hour', msg_time) AS hour, count(*) AS n_readings,
       count(*) FILTER (WHERE status = 'late_accepted') AS n_late_accepted,
       count(*) FILTER (WHERE status = 'too_late') AS n_too_late,
       (count(*) FILTER (WHERE status = 'too_late')) / count(*) AS too_late_share
FROM st GROUP BY ALL
"""
