-- The counts of a run that nothing disturbs.
SELECT job, batch_no, count(*) AS messages, count(DISTINCT msg_key) AS users,
    count(*) FILTER (msg_key IS NULL) AS keyless,
    count(DISTINCT [msg_key, msg_value]) AS distinct_messages
FROM (
    SELECT 'search' AS job, * FROM stream_search_signals
    UNION ALL SELECT 'detail', * FROM stream_detail_signals
    UNION ALL SELECT 'cart', * FROM stream_cart_signals
)
GROUP BY ALL
