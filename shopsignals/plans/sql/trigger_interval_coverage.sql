WITH steps AS (
    SELECT epoch(received_at) AS receipt, lag(epoch(received_at)) OVER in_order AS before_receipt
    FROM user_requests WHERE feed = 'search'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY access_ts, line_id)
    QUALIFY access_ms - lag(access_ms) OVER in_order <= 1800000
)
SELECT trigger_seconds, count(*) AS gaps,
    count(*) FILTER (floor(receipt / trigger_seconds) = floor(before_receipt / trigger_seconds))
        AS measured,
    measured / gaps AS share
FROM (SELECT *, unnest([5, 60, 600, 3600, 86400]) AS trigger_seconds FROM steps)
GROUP BY trigger_seconds
