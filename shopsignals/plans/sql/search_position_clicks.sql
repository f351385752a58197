SELECT order_by, page, position AS list_position, count(*) AS impressions,
    count(*) FILTER (shown.clicked) AS clicked, avg(shown.clicked::INT) AS click_rate
FROM clicked_impressions AS shown GROUP BY ALL
