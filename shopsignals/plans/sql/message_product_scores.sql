WITH named AS (
    SELECT kind, browsing_time, list_count(items) AS listed,
        unnest(coalesce(items, [product_id])) AS product_id
    FROM consume_signal_messages
)
SELECT product_id, count(*) FILTER (kind = 'product') AS direct_signals,
    count(*) FILTER (kind = 'search') AS listings,
    coalesce(sum(browsing_time / listed) FILTER (browsing_time > 0), 0) AS browsing_seconds
FROM named WHERE product_id IS NOT NULL GROUP BY ALL
