WITH givens AS (
    SELECT user_id, [product_id] AS given_products FROM distinct_pairs
    UNION ALL
    SELECT user_id, [a.product_id, b.product_id]
    FROM distinct_pairs AS a JOIN distinct_pairs AS b USING (user_id)
    WHERE a.product_id < b.product_id
), counted_givens AS (
    SELECT *, count(*) OVER (PARTITION BY given_products) AS given_baskets FROM givens
), counted_thens AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS then_baskets FROM distinct_pairs
), rules AS (
    SELECT given_products, product_id AS then_product, count(*) AS baskets,
        count(*) / any_value(given_baskets) AS confidence, any_value(then_baskets) AS then_baskets
    FROM counted_givens JOIN counted_thens USING (user_id)
    WHERE NOT list_contains(given_products, product_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (then_baskets),
    confidence * (SELECT count(DISTINCT user_id) FROM distinct_pairs) / then_baskets AS lift
FROM rules WHERE baskets >= 2 AND confidence >= 0.5
