"""Reference SQL (DuckDB dialect) for the gateway landing-folder jobs."""

LANDING_FILE_LINES_SQL = r"""
SELECT DISTINCT file_name, line_no, landed_at, regexp_replace(line, '\r$', '') AS line FROM sensor_files
"""

# Landed lines parsed as readings: BOM and CR removed, then the reading checks.
_GATEWAY_READINGS = rf"""
lines AS ({LANDING_FILE_LINES_SQL}),
texts AS (SELECT *, regexp_replace(line, '^\x{{FEFF}}', '') AS text FROM lines),
split AS (SELECT *, string_split(text, ',') AS f FROM texts),
fields AS (
    SELECT *, f[1] AS raw_id,
           regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM split
),
readings AS (
    SELECT file_name, line_no, landed_at,
           regexp_replace(raw_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sensor_id,
           CAST(t2 AS BIGINT) AS epoch, CAST(t3 AS DOUBLE) AS temperature
    FROM fields
    WHERE len(f) >= 3
      AND coalesce(regexp_full_match(t2, '[+-]?0*[0-9]{{1,10}}'), false)
      AND NOT (t2 LIKE '-%' AND TRY_CAST(t2 AS HUGEINT) <> 0)
      AND coalesce(regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR t3 IN ('NaN', 'Infinity', '-Infinity'), false)
)
"""

TEMPERATURE_BOARD_UPSERT_SQL = f"""
WITH {_GATEWAY_READINGS},
latest AS (
    SELECT sensor_id AS sensor, arg_max(temperature, (landed_at, file_name, line_no)) AS temp
    FROM readings GROUP BY sensor_id
)
SELECT coalesce(l.sensor, b.sensor) AS sensor, CASE WHEN l.sensor IS NOT NULL THEN l.temp ELSE b.temp END AS temp
FROM temperature_board b FULL OUTER JOIN latest l ON b.sensor = l.sensor
"""

SENSOR_SEARCH_DOCUMENTS_SQL = f"""
WITH {_GATEWAY_READINGS}
SELECT 'sensor' AS index, sensor_id AS id,
       CASE WHEN isnan(temperature) THEN 'NaN'
            WHEN temperature = 'infinity'::DOUBLE THEN 'Infinity'
            WHEN temperature = '-infinity'::DOUBLE THEN '-Infinity'
            ELSE CAST(temperature AS VARCHAR) END AS temp,
       CAST(epoch AS VARCHAR) AS time
FROM readings
"""

USER_DEFINED_SINK_SQL = f"""
WITH {_GATEWAY_READINGS}
SELECT file_name, line_no, sensor_id, epoch AS event_seconds, temperature FROM readings
"""

GATEWAY_FILE_HEALTH_SQL = rf"""
WITH lines AS ({LANDING_FILE_LINES_SQL}),
texts AS (SELECT *, regexp_replace(line, '^\x{{FEFF}}', '') AS text FROM lines),
split AS (SELECT *, string_split(text, ',') AS f FROM texts),
fields AS (
    SELECT *, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
    FROM split
),
checked AS (
    SELECT *,
           CASE WHEN len(f) < 3 THEN 'fields'
                WHEN NOT coalesce(regexp_full_match(t2, '[+-]?0*[0-9]{{1,10}}'), false)
                     OR (t2 LIKE '-%' AND TRY_CAST(t2 AS HUGEINT) <> 0) THEN 'time'
                WHEN NOT coalesce(regexp_full_match(t3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  OR t3 IN ('NaN', 'Infinity', '-Infinity'), false) THEN 'temperature'
           END AS reason
    FROM fields
)
SELECT file_name, max(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE text = '') AS n_blank,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'fields') AS n_bad_fields,
       count(*) FILTER (WHERE reason = 'time') AS n_bad_time,
       count(*) FILTER (WHERE reason = 'temperature') AS n_bad_temperature
FROM checked GROUP BY file_name
"""

GATEWAY_LANDING_DELAY_SQL = r"""
WITH files AS (SELECT file_name, max(landed_at) AS landed_at FROM sensor_files GROUP BY file_name),
named AS (
    SELECT *, CASE WHEN regexp_full_match(file_name, '(?s).+_[0-9]{8}T[0-9]{4}\.csv')
                   THEN try_strptime(substr(file_name, length(file_name) - 16, 13), '%Y%m%dT%H%M') END AS slot_start
    FROM files
)
SELECT file_name, CASE WHEN slot_start IS NOT NULL THEN left(file_name, length(file_name) - 18) END AS gateway,
       slot_start, slot_start + INTERVAL 5 MINUTE AS slot_end, landed_at,
       epoch_us(landed_at) - epoch_us(slot_start + INTERVAL 5 MINUTE) AS delay_us
FROM named
"""

BOARD_CHANGES_SQL = f"""
WITH {_GATEWAY_READINGS},
latest AS (
    SELECT sensor_id AS sensor, arg_max(temperature, (landed_at, file_name, line_no)) AS temp
    FROM readings GROUP BY sensor_id
)
SELECT coalesce(l.sensor, b.sensor) AS sensor, b.temp AS old_temp,
       CASE WHEN l.sensor IS NOT NULL THEN l.temp ELSE b.temp END AS new_temp,
       CASE WHEN b.sensor IS NULL THEN 'inserted' WHEN l.sensor IS NULL THEN 'kept' ELSE 'updated' END AS change
FROM temperature_board b FULL OUTER JOIN latest l ON b.sensor = l.sensor
"""
