WITH present AS (
    SELECT epoch_us(max(received_at)) AS now FROM raw_lines WHERE feed IN ('detail', 'cart')
), scores AS (
    SELECT user_id, product_id, count(*) AS actions, max(access_ts) AS last_ts,
        sum(pow(0.5, greatest((SELECT now FROM present) - epoch_us(access_ts), 0) / 86400e6 / 3))
            AS score
    FROM all_actions WHERE access_ts IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN score < 1e-300 THEN 0 ELSE score END AS score) FROM scores
