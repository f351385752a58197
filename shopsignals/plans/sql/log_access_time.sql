SELECT feed, line_id, time_text, access_time, access_ts FROM live_lines
