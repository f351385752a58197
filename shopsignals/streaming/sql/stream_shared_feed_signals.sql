SELECT 'detail' AS job, batch_no, 'python_test1' AS topic, user_id AS msg_key,
    product_id AS msg_value
FROM served_products WHERE feed IN ('detail', 'cart')
UNION ALL
SELECT DISTINCT 'cart', batch_no, 'python_test1', user_id, product_id
FROM carted_products WHERE feed IN ('detail', 'cart')
