-- What a consumer decodes from a run that nothing disturbs.
SELECT 'search' AS kind, user_id, NULL::VARCHAR AS product_id, items, browsing_time
FROM published_searches
UNION ALL SELECT 'product', msg_key, msg_value, NULL, NULL FROM stream_detail_signals
UNION ALL SELECT 'product', msg_key, msg_value, NULL, NULL FROM stream_cart_signals
