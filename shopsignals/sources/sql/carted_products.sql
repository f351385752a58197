-- What counts as an add or a check, in whichever feed it occurs.
SELECT feed, file_name, line_id, batch_no, received_at, access_ts, access_ms, event_day,
    action, user_id, product_id, checked
FROM (
    SELECT 'add' AS action, * FROM parsed_lines
    WHERE request_path = '/product/car/add_to_car.action'
    UNION ALL BY NAME
    SELECT 'check' AS action, * FROM line_items
    WHERE request_path = '/product/car/checked_car_items.action'
)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
