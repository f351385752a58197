SELECT * FROM explode_items WHERE user_id IS NOT NULL AND product_id IS NOT NULL
