SELECT * FROM product_views WHERE access_ts IS NOT NULL
