SELECT feed, line_id, time_text, log_level, remote_ip, request_info, message, response_info
FROM live_lines
