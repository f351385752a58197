SELECT *, rank() OVER (PARTITION BY user_id ORDER BY browsing_time DESC NULLS LAST) AS gap_rank
FROM (SELECT *, access_time - before_time AS browsing_time FROM window_previous_access)
