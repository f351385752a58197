SELECT user_id, product_id, min(batch_no) AS batch_no FROM cart_actions GROUP BY ALL
