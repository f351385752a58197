SELECT user_id, product_id FROM cart_actions WHERE action = 'add'
