SELECT time_bucket(INTERVAL 30 MINUTE, access_ts) - to_minutes(back) AS window_start, product_id,
    count(*) AS views, count(DISTINCT user_id) AS viewers
FROM (SELECT *, unnest([0, 30]) AS back FROM timed_views)
WHERE received_at <= access_ts + INTERVAL 10 MINUTE
GROUP BY ALL
