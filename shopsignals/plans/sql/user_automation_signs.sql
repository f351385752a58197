WITH days AS (
    SELECT user_id, count(*) AS lines, count(DISTINCT hour(access_ts))::INT AS hours
    FROM user_requests GROUP BY user_id, event_day
)
SELECT user_id, sum(lines)::BIGINT AS requests, count(*) AS active_days,
    max(hours) AS longest_day_hours, max(hours) > 18 AS sleepless
FROM days GROUP BY user_id
