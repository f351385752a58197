SELECT line_id, request_path, access_time, log_level, remote_ip, message, user_id, checked,
    product_id, items, quantity, access_ts
FROM live_lines WHERE feed = 'cart'
