WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM user_products QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
    count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM owned AS a JOIN owned AS b USING (product_id)
WHERE a.user_id < b.user_id
GROUP BY ALL HAVING similarity >= 0.5
