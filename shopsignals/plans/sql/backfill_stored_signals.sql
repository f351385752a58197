WITH gaps AS (
    SELECT *, access_time - lag(access_time) OVER in_order AS gap
    FROM parsed_lines WHERE feed = 'stored' AND request_path = '/product/search.action'
    WINDOW in_order AS (PARTITION BY file_name, user_id ORDER BY access_ts NULLS FIRST, value)
)
SELECT 'search' AS job, file_name, 'python_test1' AS topic, user_id AS msg_key,
    json_object('items', items, 'browsing_time', gap)::VARCHAR AS msg_value
FROM gaps
QUALIFY rank() OVER (PARTITION BY file_name, user_id ORDER BY gap DESC NULLS LAST) <= 2
UNION ALL
SELECT 'detail', file_name, 'python_test1', user_id, product_id
FROM served_products WHERE feed = 'stored' AND request_path = '/product/detail.action'
UNION ALL
SELECT DISTINCT 'cart', file_name, 'python_test1', user_id, product_id
FROM carted_products WHERE feed = 'stored'
