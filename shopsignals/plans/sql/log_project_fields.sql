SELECT feed, line_id,
    try_cast(regexp_extract(response_info_status, '^\d{1,9}$') AS INT) AS status,
    try_cast(regexp_extract(response_info_duration, '^\d{1,9}$') AS INT) AS duration,
    length(response_info_data)::INT AS payload_length
FROM live_lines
