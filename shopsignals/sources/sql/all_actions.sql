SELECT 'view' AS action, user_id, product_id, access_ts, event_day, batch_no FROM product_views
UNION ALL
SELECT action, user_id, product_id, access_ts, event_day, batch_no FROM cart_actions
