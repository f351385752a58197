SELECT * FROM cart_events
WHERE request_path IN ('/product/car/add_to_car.action', '/product/car/checked_car_items.action')
