WITH days AS (
    SELECT event_day, product_id, count(DISTINCT user_id) AS viewers FROM timed_views GROUP BY ALL
), rises AS (
    SELECT today.*, coalesce(yesterday.viewers, 0) AS previous_viewers,
        today.viewers - previous_viewers AS rise
    FROM days AS today LEFT JOIN days AS yesterday
        ON yesterday.product_id = today.product_id AND yesterday.event_day = today.event_day - 1
)
SELECT event_day,
    (row_number() OVER (PARTITION BY event_day ORDER BY rise DESC, product_id))::INT AS place,
    product_id, viewers, previous_viewers, rise
FROM rises WHERE rise > 0
QUALIFY place <= 20
