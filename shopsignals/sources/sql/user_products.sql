SELECT DISTINCT user_id, product_id FROM all_actions
