SELECT * FROM (
    SELECT line_id, user_id, batch_no, items,
        access_time - max(access_time) OVER came_before AS browsing_time
    FROM user_requests WHERE feed = 'search'
    WINDOW came_before AS (
        PARTITION BY user_id ORDER BY batch_no, access_ts, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE browsing_time >= 0
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY browsing_time DESC) <= 2
