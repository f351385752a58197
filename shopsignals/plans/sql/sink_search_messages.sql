SELECT 'python_test1' AS topic, user_id AS msg_key,
    json_object('items', items, 'browsing_time', browsing_time)::VARCHAR AS msg_value
FROM search_top_browsing
