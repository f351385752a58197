SELECT feed, line_id, response_info_status, response_info_duration, response_info_data
FROM live_lines
