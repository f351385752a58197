WITH added AS (
    SELECT user_id, product_id, max(access_ts) AS added_ts, count(*) AS adds
    FROM cart_actions WHERE action = 'add' AND access_ts IS NOT NULL GROUP BY ALL
)
SELECT * FROM added
WHERE added_ts + INTERVAL 24 HOUR < (SELECT max(received_at) FROM raw_lines WHERE feed = 'cart')
    AND NOT EXISTS (
        SELECT 1 FROM cart_actions AS tick
        WHERE tick.action = 'check' AND tick.checked = 'true'
            AND tick.user_id = added.user_id AND tick.product_id = added.product_id
            AND tick.access_ts BETWEEN added_ts AND added_ts + INTERVAL 24 HOUR
    )
