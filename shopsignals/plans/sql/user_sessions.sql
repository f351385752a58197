WITH requests AS (
    SELECT user_id, feed, access_ts,
        row_number() OVER in_order AS step,
        coalesce(access_ms - lag(access_ms) OVER in_order > 1800000, true) AS opens
    FROM user_requests
    WINDOW in_order AS (
        PARTITION BY user_id ORDER BY access_ts, list_position(['search', 'detail', 'cart'], feed)
    )
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY step) AS session_no
    FROM requests
)
SELECT user_id, session_no, min(access_ts) AS start_ts, max(access_ts) AS end_ts,
    count(*) FILTER (feed = 'search') AS search_lines,
    count(*) FILTER (feed = 'detail') AS detail_lines,
    count(*) FILTER (feed = 'cart') AS cart_lines,
    arg_min(feed, step) AS entry_feed, arg_max(feed, step) AS exit_feed
FROM numbered GROUP BY ALL
