WITH pieces AS (
    SELECT *, string_split(value, ' - ') AS piece,
        string_split(replace(piece[4], '`', ''), ' ~ ') AS request,
        string_split(replace(piece[6], '`', ''), ' ~ ') AS response
    FROM raw_lines
)
SELECT * EXCLUDE (piece, request, response),
    piece[1] AS time_text, piece[2] AS log_level, piece[3] AS remote_ip,
    piece[4] AS request_info, piece[5] AS message, piece[6] AS response_info,
    request[1] AS request_method, request[2] AS request_path,
    request[3] AS request_http_version, request[4] AS request_referrer,
    response[1] AS response_info_status, response[2] AS response_info_duration,
    response[3] AS response_info_data,
    CASE WHEN regexp_full_match(piece[1], '\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d,\d{3}\]')
        THEN try_strptime(piece[1], '[%Y-%m-%d %H:%M:%S,%g]') END AS access_ts,
    epoch_ms(access_ts) AS access_ms,
    floor(access_ms / 1000)::BIGINT AS access_time,
    access_ts::DATE AS event_day,
    coalesce(piece[2] = 'INFO' AND piece[5] = 'OK', false) AS successful
FROM pieces
