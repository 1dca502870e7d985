"""Reference SQL (DuckDB dialect) for the order and account jobs."""

ORDER_DEDUP_SQL = """
SELECT order_id,
       arg_min(user_id, (time_ms, money, user_id)) AS user_id,
       arg_min(money, (time_ms, money, user_id)) AS money,
       min(time_ms) AS time_ms,
       count(*) AS copies
FROM order_events GROUP BY order_id
"""

ORDER_USER_TOTALS_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL})
SELECT user_id, count(*) AS n_orders, sum(money)::BIGINT AS total_money,
       min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM o GROUP BY user_id
"""

ORDER_USER_RUNNING_SPEND_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL})
SELECT order_id, user_id, time_ms,
       sum(money) OVER w::BIGINT AS running_money, count(*) OVER w AS running_orders
FROM o WINDOW w AS (PARTITION BY user_id ORDER BY time_ms, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ORDER_REVENUE_PER_MINUTE_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL})
SELECT make_timestamp((time_ms // 60000) * 60000 * 1000) AS window_start, count(*) AS n_orders,
       sum(money)::BIGINT AS revenue, count(DISTINCT user_id) AS n_users
FROM o GROUP BY window_start
"""

RENDER_ORDERS_NAMED_SQL = """
SELECT order_id,
       'Order{id=''' || order_id || ''', userId=''' || user_id || ''', money=' || CAST(money AS VARCHAR)
       || ', time=' || CAST(time_ms AS VARCHAR) || '}' AS text
FROM order_events
"""

EXPORT_ORDERS_TEXT_SQL = """
SELECT '(' || order_id || ',' || user_id || ',' || CAST(money AS VARCHAR) || ',' || CAST(time_ms AS VARCHAR) || ')' AS line
FROM order_events
"""

READ_USER_ACCOUNTS_SQL = """
SELECT id, username, password, name,
       'UserInfo{id=' || CAST(id AS VARCHAR) || ', username=''' || coalesce(username, 'null')
       || ''', password=''' || coalesce(password, 'null') || ''', name=''' || coalesce(name, 'null') || '''}' AS text
FROM user_accounts
"""

ORDER_USER_SESSIONS_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL}),
g AS (
    SELECT *, CASE WHEN lag(time_ms) OVER w IS NULL OR time_ms - lag(time_ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
    FROM o WINDOW w AS (PARTITION BY user_id ORDER BY time_ms, order_id)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY time_ms, order_id) AS session_no FROM g)
SELECT user_id, make_timestamp(min(time_ms) * 1000) AS session_start,
       make_timestamp(max(time_ms) * 1000) AS session_last_order, count(*) AS n_orders, sum(money)::BIGINT AS money
FROM n GROUP BY user_id, session_no
"""

ORDERS_WITH_ACCOUNTS_SQL = f"""
WITH o AS ({ORDER_DEDUP_SQL})
SELECT order_id, make_timestamp(time_ms * 1000) AS ordered_at, money, a.id AS account_id, a.username, a.name
FROM o JOIN user_accounts a ON o.user_id = CAST(a.id AS VARCHAR)
"""
