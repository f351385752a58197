SELECT line_id, user_id, items,
    access_time - lag(access_time) OVER in_order AS browsing_time
FROM search_events
WINDOW in_order AS (PARTITION BY user_id ORDER BY access_ts NULLS FIRST, line_id)
