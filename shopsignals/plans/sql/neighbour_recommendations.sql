WITH candidates AS (
    SELECT user_id, neighbour_id AS product_id, sum(shared_users)::BIGINT AS score,
        count(*) AS sources
    FROM user_products JOIN similar_products USING (product_id)
    GROUP BY user_id, neighbour_id
)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id))::INT AS place,
    product_id, score, sources
FROM candidates ANTI JOIN user_products USING (user_id, product_id)
QUALIFY place <= 10
