WITH signals AS (
    SELECT user_id, unnest(list_distinct(items)) AS product_id, 1 AS hit, browsing_time
    FROM published_searches WHERE user_id IS NOT NULL
    UNION ALL BY NAME SELECT user_id, product_id, 1 AS viewed FROM product_views
    UNION ALL BY NAME SELECT user_id, product_id, batch_no FROM cart_actions
)
SELECT user_id, product_id, count(hit) AS search_hits,
    coalesce(sum(browsing_time), 0)::BIGINT AS browsing_seconds,
    count(viewed) AS views, count(DISTINCT batch_no) AS cart_batches
FROM signals GROUP BY ALL
