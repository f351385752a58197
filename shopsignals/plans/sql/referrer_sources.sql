WITH served AS (
    SELECT event_day, user_id, items, translate(
        nullif(regexp_extract(request_referrer, '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1), ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM live_lines WHERE feed = 'detail' AND successful AND access_ts IS NOT NULL
)
SELECT event_day, host, count(*) AS requests, count(DISTINCT user_id) AS users,
    len(list_distinct(flatten(list(items)))) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS share
FROM served GROUP BY event_day, host
