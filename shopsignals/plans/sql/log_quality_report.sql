WITH judged AS (
    SELECT feed, batch_no,
        CASE WHEN response_info IS NULL THEN 'short'
            WHEN access_ts IS NULL THEN 'time'
            WHEN NOT readable THEN 'payload'
            WHEN user_id IS NULL THEN 'anonymous'
            ELSE 'good'
        END AS verdict,
        received_at > access_ts + INTERVAL 10 MINUTE AS is_late,
        row_number() OVER (PARTITION BY feed, value ORDER BY received_at, line_id) > 1 AS is_resent
    FROM live_lines
)
SELECT feed, batch_no, count(*) AS lines,
    count(*) FILTER (verdict = 'short') AS short_lines,
    count(*) FILTER (verdict = 'time') AS bad_times,
    count(*) FILTER (verdict = 'payload') AS bad_payloads,
    count(*) FILTER (verdict = 'anonymous') AS anonymous,
    count(*) FILTER (verdict = 'good') AS good,
    count(*) FILTER (is_late) AS late,
    count(*) FILTER (is_resent) AS resent
FROM judged GROUP BY ALL
