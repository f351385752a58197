WITH typed AS (
    SELECT batch_no, type_id, user_id,
        batch_no = min(batch_no) OVER (PARTITION BY type_id, user_id) AS is_first
    FROM product_views LEFT JOIN product_types USING (product_id)
)
SELECT batch_no, type_id, count(*) AS views,
    (sum(count(*)) OVER (PARTITION BY type_id ORDER BY batch_no))::BIGINT AS total_views,
    count(DISTINCT user_id) FILTER (is_first) AS new_viewers
FROM typed GROUP BY batch_no, type_id
