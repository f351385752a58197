WITH steps AS (
    SELECT user_id, product_id, access_ts,
        access_ms - lag(access_ms) OVER (PARTITION BY user_id ORDER BY access_ts) AS pause
    FROM timed_views
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY access_ts) AS session
    FROM steps
)
SELECT user_id, min(access_ts) AS start_ts, max(access_ts) AS end_ts, count(*) AS views,
    count(DISTINCT product_id) AS products
FROM numbered GROUP BY user_id, session
