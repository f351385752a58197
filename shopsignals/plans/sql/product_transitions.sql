SELECT from_product, to_product, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS share
FROM product_moves GROUP BY from_product, to_product
