WITH gaps AS (
    SELECT *, access_time - lag(access_time) OVER in_order AS gap
    FROM user_requests WHERE feed = 'search'
    WINDOW in_order AS (PARTITION BY user_id, event_day ORDER BY access_ts, line_id)
), kept AS (
    SELECT * FROM gaps WHERE gap IS NOT NULL AND items IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY user_id, event_day ORDER BY gap DESC) <= 2
)
SELECT event_day, user_id, listed AS product_id, max(gap) AS browsing_time, count(*) AS searches
FROM (SELECT event_day, user_id, gap, unnest(list_distinct(items)) AS listed FROM kept)
GROUP BY ALL
