SELECT 'detail' AS job, * FROM stream_detail_signals
UNION ALL SELECT 'cart', * FROM stream_cart_signals
