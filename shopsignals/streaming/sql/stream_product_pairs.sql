WITH owned AS (
    SELECT DISTINCT user_id, product_id FROM decoded_messages WHERE kind = 'product'
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS users
FROM owned AS a JOIN owned AS b USING (user_id)
WHERE a.product_id < b.product_id
GROUP BY ALL HAVING users >= 2
