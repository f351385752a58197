WITH steps AS (
    SELECT user_id, lag(keyword) OVER in_order AS from_keyword, keyword AS to_keyword,
        access_ms - lag(access_ms) OVER in_order AS pause,
        lag(len(items)) OVER in_order = 0 AND len(items) > 0 AS is_rescue
    FROM keyword_searches WHERE access_ts IS NOT NULL AND user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY access_ts, line_id)
)
SELECT from_keyword, to_keyword, count(*) AS changes, count(DISTINCT user_id) AS users,
    count(*) FILTER (is_rescue) AS rescues
FROM steps WHERE from_keyword <> to_keyword AND pause <= 1800000 GROUP BY ALL
