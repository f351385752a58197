SELECT file_name,
    CASE WHEN response_info IS NULL THEN 'short_line'
        WHEN access_ts IS NULL THEN 'bad_time'
        WHEN NOT readable THEN 'bad_payload'
        WHEN request_path = '/product/search.action' THEN 'search'
        WHEN request_path = '/product/detail.action' THEN 'detail'
        WHEN starts_with(request_path, '/product/car/') THEN 'cart'
        ELSE 'other_path'
    END AS outcome,
    event_day, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM parsed_lines WHERE feed = 'stored'
GROUP BY ALL
