SELECT user_id, lag(product_id) OVER in_order AS from_product, product_id AS to_product
FROM timed_views
WINDOW in_order AS (PARTITION BY user_id ORDER BY access_ts, line_id, position)
QUALIFY from_product <> to_product AND access_ms - lag(access_ms) OVER in_order <= 1800000
