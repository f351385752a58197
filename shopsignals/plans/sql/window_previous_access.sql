SELECT line_id, user_id, access_time,
    lag(access_time) OVER (PARTITION BY user_id ORDER BY access_ts NULLS FIRST, line_id)
        AS before_time
FROM search_events
