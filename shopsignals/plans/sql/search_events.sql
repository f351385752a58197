SELECT line_id, access_time, log_level, remote_ip, message, request_method, request_path,
    request_http_version, request_referrer, response_info_status, response_info_duration,
    user_id, keyword_tokenizer, items, order_by, page, keyword, reverse, access_ts
FROM live_lines WHERE feed = 'search'
