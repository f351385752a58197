SELECT * FROM line_items WHERE feed = 'search' AND product_id IS NOT NULL
