SELECT user_id, product_id,
    count(*) FILTER (action = 'view') AS views,
    count(*) FILTER (action = 'add') AS adds,
    count(*) FILTER (action = 'check') AS checks,
    min(access_ts) AS first_ts, max(access_ts) AS last_ts, max(batch_no) AS last_batch
FROM all_actions GROUP BY ALL
