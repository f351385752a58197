SELECT line_id, request_referrer, user_id, items, access_time, log_level, remote_ip, message,
    access_ts
FROM live_lines WHERE feed = 'detail'
