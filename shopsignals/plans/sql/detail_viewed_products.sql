SELECT user_id, product_id FROM product_views
