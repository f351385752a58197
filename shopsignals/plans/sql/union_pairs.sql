SELECT * FROM cart_checked_products UNION ALL SELECT * FROM cart_added_products
