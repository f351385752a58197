SELECT line_id, position AS item_position, user_id, product_id FROM line_items WHERE feed = 'detail'
