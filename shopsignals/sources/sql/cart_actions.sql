SELECT * FROM carted_products WHERE feed = 'cart'
