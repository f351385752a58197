SELECT file_name, line_no, access_time, access_ts, log_level, remote_ip, request_method,
    request_path, request_http_version, request_referrer, message, response_info_status,
    response_info_duration, response_info_data
FROM split_lines WHERE feed = 'stored'
