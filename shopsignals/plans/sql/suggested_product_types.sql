SELECT near.product_id, type_id, sum(shared_users)::BIGINT AS votes, count(*) AS neighbours
FROM similar_products AS near JOIN product_types AS listed ON listed.product_id = near.neighbour_id
WHERE near.product_id NOT IN (SELECT product_id FROM product_types)
GROUP BY near.product_id, type_id
QUALIFY row_number() OVER (PARTITION BY near.product_id ORDER BY votes DESC, type_id) = 1
