WITH products AS (
    SELECT product_id, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (action <> 'view') AS cart_users
    FROM all_actions GROUP BY ALL
)
SELECT type_id, (row_number() OVER best_first)::INT AS place, product_id, users, cart_users
FROM products LEFT JOIN product_types USING (product_id)
WINDOW best_first AS (PARTITION BY type_id ORDER BY users DESC, cart_users DESC, product_id)
QUALIFY place <= 10
