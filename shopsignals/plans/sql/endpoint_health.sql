WITH hours AS (
    SELECT date_trunc('hour', access_ts) AS hour_start,
        split_part(request_path, '?', 1) AS endpoint,
        count(*) AS requests, count(*) FILTER (NOT successful) AS failures,
        count(*) FILTER (regexp_full_match(response_info_status, '5\d\d')) AS server_errors,
        list_sort(
            list(try_cast(response_info_duration AS BIGINT))
                FILTER (regexp_full_match(response_info_duration, '\d{1,9}'))
        ) AS durations
    FROM split_lines
    WHERE feed = 'stored' AND access_ts IS NOT NULL AND request_path IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (durations),
    durations[(50 * len(durations) + 99) // 100] AS duration_p50,
    durations[(95 * len(durations) + 99) // 100] AS duration_p95,
    durations[-1] AS duration_max
FROM hours
