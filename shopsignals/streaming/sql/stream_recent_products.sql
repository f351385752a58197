WITH newest AS (
    SELECT user_id, product_id, max(msg_ts) AS last_ts,
        max((msg_ts, topic, msg_partition, msg_offset)) AS sent
    FROM decoded_messages WHERE kind = 'product' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, list(product_id ORDER BY sent DESC)[:20] AS products, max(last_ts) AS last_ts
FROM newest GROUP BY ALL
