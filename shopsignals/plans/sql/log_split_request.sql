SELECT feed, line_id, request_method, request_path, request_http_version, request_referrer
FROM live_lines
