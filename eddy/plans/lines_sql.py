"""Reference SQL (DuckDB dialect) for the word, tally and student jobs."""

# Comma tokens with the trailing-empty rule: '' -> [''], ',,' -> [], 'a,,b,,' -> [a, '', b].
WORD_TOKENS_SQL = r"""
WITH t AS (
    SELECT line_id, received_at,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
    FROM word_lines
)
SELECT line_id, unnest(generate_series(0, len(toks) - 1))::INTEGER AS position, received_at, unnest(toks) AS token
FROM t
"""

ROLLING_WORD_COUNT_SQL = f"""
WITH tok AS ({WORD_TOKENS_SQL})
SELECT line_id, position, token,
       count(*) OVER (PARTITION BY token ORDER BY received_at, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM tok
"""

WORD_TOTALS_SQL = f"""
WITH tok AS ({WORD_TOKENS_SQL})
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM tok GROUP BY token
"""

WORD_WINDOWED_COUNTS_SQL = f"""
WITH tok AS ({WORD_TOKENS_SQL}),
w AS (SELECT token, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start FROM tok)
SELECT token, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS occurrences
FROM w GROUP BY token, window_start
"""

LINE_SESSIONS_GLOBAL_SQL = """
WITH g AS (
    SELECT *, CASE WHEN lag(received_at) OVER o IS NULL
                     OR epoch_us(received_at) - epoch_us(lag(received_at) OVER o) > 10000000 THEN 1 ELSE 0 END AS s
    FROM word_lines WINDOW o AS (ORDER BY received_at, line_id)
),
n AS (SELECT *, sum(s) OVER (ORDER BY received_at, line_id) AS session_no FROM g)
SELECT min(received_at) AS session_start, max(received_at) + INTERVAL 10 SECOND AS session_end,
       arg_min(line, (received_at, line_id)) AS first_line, count(*) AS n_lines
FROM n GROUP BY session_no
"""

PUBLISH_LINES_ONCE_SQL = """
SELECT CAST(line_id AS VARCHAR) AS msg_key, line AS msg_value FROM word_lines
"""

# 'key value' lines: split at single spaces, drop trailing empty fields,
# field 2 must be a signed 32-bit integer.
_KEY_VALUE = r"""
f AS (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS fields
    FROM {table}
),
p AS (
    SELECT line_id, received_at,
           len(fields) >= 2 AND coalesce(regexp_full_match(fields[2], '[+-]?[0-9]+'), false)
               AND coalesce(TRY_CAST(fields[2] AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS valid,
           fields
    FROM f
)
"""

PARSE_TALLY_LINES_SQL = f"""
WITH {_KEY_VALUE.format(table='tally_lines')}
SELECT line_id, received_at,
       CASE WHEN valid THEN fields[1] END AS tally_key,
       CASE WHEN valid THEN CAST(fields[2] AS INTEGER) END AS tally_value, valid
FROM p
"""

_TALLIES = f"tallies AS (SELECT * FROM ({PARSE_TALLY_LINES_SQL}) WHERE valid)"

ROLLING_KEY_SUM_SQL = f"""
WITH {_TALLIES}
SELECT line_id, tally_key, tally_value,
       sum(tally_value::BIGINT) OVER (PARTITION BY tally_key ORDER BY received_at, line_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum
FROM tallies
"""

TALLY_TUMBLING_SUM_SQL = f"""
WITH {_TALLIES},
w AS (SELECT *, make_timestamp((epoch_us(received_at) // 10000000) * 10000000) AS window_start FROM tallies)
SELECT tally_key, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       sum(tally_value::BIGINT)::BIGINT AS total, count(*) AS n_lines
FROM w GROUP BY tally_key, window_start
"""

TALLY_SLIDING_SUM_SQL = f"""
WITH {_TALLIES},
w AS (
    SELECT t.*, make_timestamp(((epoch_us(received_at) // 5000000) - k) * 5000000) AS window_start
    FROM tallies t, (VALUES (0), (1)) AS ks(k)
)
SELECT tally_key, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       sum(tally_value::BIGINT)::BIGINT AS total, count(*) AS n_lines
FROM w GROUP BY tally_key, window_start
"""

TALLY_TOTALS_SQL = f"""
WITH {_TALLIES}
SELECT tally_key, sum(tally_value::BIGINT)::BIGINT AS total, count(*) AS n_lines, max(received_at) AS last_received_at
FROM tallies GROUP BY tally_key
"""

TALLY_KEY_SESSIONS_SQL = f"""
WITH {_TALLIES},
g AS (
    SELECT *, CASE WHEN lag(received_at) OVER o IS NULL
                     OR epoch_us(received_at) - epoch_us(lag(received_at) OVER o) > 10000000 THEN 1 ELSE 0 END AS s
    FROM tallies WINDOW o AS (PARTITION BY tally_key ORDER BY received_at, line_id)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY tally_key ORDER BY received_at, line_id) AS session_no FROM g)
SELECT tally_key, min(received_at) AS session_start, max(received_at) + INTERVAL 10 SECOND AS session_end,
       sum(tally_value::BIGINT)::BIGINT AS total, count(*) AS n_lines
FROM n GROUP BY tally_key, session_no
"""

PARSE_STUDENT_LINES_SQL = f"""
WITH {_KEY_VALUE.format(table='student_lines')}
SELECT line_id, received_at,
       CASE WHEN valid THEN fields[1] END AS name,
       CASE WHEN valid THEN CAST(fields[2] AS INTEGER) END AS age, valid
FROM p
"""

STUDENT_COUNT_WINDOW_SQL = f"""
WITH s AS (SELECT * FROM ({PARSE_STUDENT_LINES_SQL}) WHERE valid),
n AS (SELECT *, (row_number() OVER (ORDER BY received_at, line_id) - 1) // 10 AS window_index FROM s)
SELECT window_index, sum(CASE WHEN age > 10 THEN age ELSE 0 END)::BIGINT AS age_sum
FROM n GROUP BY window_index HAVING count(*) = 10
"""

USER_FLAT_FUNCTION_SQL = f"""
SELECT line_id, position, token FROM ({WORD_TOKENS_SQL})
"""

USER_WINDOW_FUNCTION_SQL = STUDENT_COUNT_WINDOW_SQL
