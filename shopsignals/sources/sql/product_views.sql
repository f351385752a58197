SELECT * FROM served_products WHERE feed = 'detail'
