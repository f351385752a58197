-- Timed impressions and actions in one table.
SELECT action, user_id, product_id, access_ts, event_day
FROM (
    SELECT 'impression' AS action, * FROM shown_products
    UNION ALL BY NAME SELECT * FROM all_actions
)
WHERE access_ts IS NOT NULL
