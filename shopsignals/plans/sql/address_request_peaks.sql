WITH counted AS (
    SELECT remote_ip, user_id, access_ts, count(*) OVER (
        PARTITION BY remote_ip ORDER BY access_ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING
    ) AS ahead
    FROM live_lines WHERE access_ts IS NOT NULL AND remote_ip IS NOT NULL
)
SELECT remote_ip, count(*) AS requests, count(DISTINCT user_id) AS users,
    max(ahead) AS peak_requests, first(access_ts ORDER BY ahead DESC, access_ts) AS peak_start
FROM counted GROUP BY ALL
