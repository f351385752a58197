-- Per delivery and user, the searches with the two longest gaps.
SELECT * FROM (
    SELECT batch_no, user_id, items, access_time - lag(access_time) OVER in_order AS browsing_time
    FROM live_lines WHERE feed = 'search'
    WINDOW in_order AS (PARTITION BY batch_no, user_id ORDER BY access_ts NULLS FIRST, line_id)
)
QUALIFY rank() OVER (PARTITION BY batch_no, user_id ORDER BY browsing_time DESC NULLS LAST) <= 2
