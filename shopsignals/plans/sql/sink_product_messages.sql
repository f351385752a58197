SELECT 'python_test1' AS topic, user_id AS msg_key, product_id AS msg_value FROM distinct_pairs
