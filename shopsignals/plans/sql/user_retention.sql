WITH days AS (
    SELECT DISTINCT user_id, event_day, min(event_day) OVER (PARTITION BY user_id) AS cohort_day
    FROM user_requests
), cohorts AS (
    SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM days GROUP BY ALL
)
SELECT cohort_day, (event_day - cohort_day)::INT AS days_since, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS share
FROM days JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, event_day, cohort_users
