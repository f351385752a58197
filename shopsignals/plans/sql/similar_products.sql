WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS users FROM user_products
), pairs AS (
    SELECT own.product_id, other.product_id AS neighbour_id, count(*) AS shared_users,
        any_value(own.users * other.users) AS both_users
    FROM owned AS own JOIN owned AS other USING (user_id)
    WHERE own.product_id <> other.product_id
    GROUP BY ALL HAVING shared_users >= 2
)
SELECT product_id, (row_number() OVER nearest_first)::INT AS place, neighbour_id, shared_users,
    shared_users / sqrt(both_users) AS similarity
FROM pairs
WINDOW nearest_first AS (
    PARTITION BY product_id ORDER BY shared_users * shared_users / both_users DESC, neighbour_id
)
QUALIFY place <= 20
