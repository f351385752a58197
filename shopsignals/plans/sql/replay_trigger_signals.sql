WITH gaps AS (
    SELECT *, access_time - lag(access_time) OVER in_order AS gap
    FROM (
        SELECT *, floor(epoch(received_at) / 5)::BIGINT * 5 AS slot_start
        FROM live_lines WHERE feed = 'search'
    )
    WINDOW in_order AS (PARTITION BY slot_start, user_id ORDER BY access_ts NULLS FIRST, line_id)
)
SELECT 'search' AS job, slot_start, user_id AS msg_key,
    json_object('items', items, 'browsing_time', gap)::VARCHAR AS msg_value
FROM gaps
QUALIFY rank() OVER (PARTITION BY slot_start, user_id ORDER BY gap DESC NULLS LAST) <= 2
UNION ALL
SELECT DISTINCT 'cart', floor(epoch(received_at) / 5)::BIGINT * 5, user_id, product_id
FROM cart_actions
