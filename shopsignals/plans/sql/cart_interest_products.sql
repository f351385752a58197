SELECT user_id, product_id,
    count(*) FILTER (action = 'add') AS adds, count(*) FILTER (action = 'check') AS checks
FROM cart_actions GROUP BY ALL
