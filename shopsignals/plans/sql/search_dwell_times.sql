WITH instants AS (
    SELECT user_id, access_ms,
        lead(access_ms) OVER in_order - access_ms AS dwell_ms,
        lead(min(feed)) OVER in_order AS next_feed
    FROM user_requests GROUP BY user_id, access_ms
    WINDOW in_order AS (PARTITION BY user_id ORDER BY access_ms)
    QUALIFY dwell_ms <= 1800000
)
SELECT line_id, user_id, dwell_ms, next_feed
FROM user_requests LEFT JOIN instants USING (user_id, access_ms)
WHERE feed = 'search'
