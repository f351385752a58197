WITH changes AS (
    SELECT * FROM user_requests
    WHERE feed = 'cart' AND successful AND product_id IS NOT NULL AND request_path IN (
        '/product/car/add_to_car.action', '/product/car/update_car.action',
        '/product/car/remove_from_car.action'
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY access_ts DESC, line_id DESC
    ) = 1
), checks AS (
    SELECT * FROM served_products
    WHERE feed = 'cart' AND access_ts IS NOT NULL
        AND request_path = '/product/car/checked_car_items.action'
)
SELECT changes.user_id, changes.product_id,
    try_cast(regexp_extract(changes.quantity, '^\d{1,9}$') AS INT) AS quantity,
    coalesce(checks.checked = 'true', false) AS checked, changes.access_ts AS changed_ts
FROM changes LEFT JOIN checks
    ON checks.user_id = changes.user_id AND checks.product_id = changes.product_id
    AND [checks.access_ms, checks.line_id] > [changes.access_ms, changes.line_id]
WHERE changes.request_path <> '/product/car/remove_from_car.action'
QUALIFY row_number() OVER (
    PARTITION BY changes.line_id ORDER BY checks.access_ts DESC, checks.line_id DESC
) = 1
