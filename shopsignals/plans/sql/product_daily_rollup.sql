SELECT ['day_product', 'day', 'product', 'all'][grouping(event_day, product_id) + 1] AS grain,
    event_day, product_id,
    count(*) FILTER (action = 'impression') AS impressions,
    count(*) FILTER (action = 'view') AS views,
    count(*) FILTER (action = 'add') AS adds,
    count(*) FILTER (action = 'check') AS checks,
    count(DISTINCT user_id) FILTER (action <> 'impression') AS users
FROM timed_contacts
GROUP BY CUBE (event_day, product_id)
HAVING count(*) > 0
