SELECT user_id, items, browsing_time FROM window_browsing_time
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY browsing_time DESC NULLS LAST) <= 2
