SELECT viewed.line_id, viewed.position AS item_position, viewed.user_id, viewed.product_id,
    shown.line_id AS search_line_id, shown.keyword, shown.position AS list_position,
    viewed.access_ms - shown.access_ms AS delay_ms
FROM timed_views AS viewed
LEFT JOIN shown_products AS shown
    ON shown.user_id = viewed.user_id AND shown.product_id = viewed.product_id
    AND viewed.access_ms - shown.access_ms BETWEEN 0 AND 1800000
QUALIFY row_number() OVER (
    PARTITION BY viewed.line_id, viewed.position
    ORDER BY delay_ms, shown.line_id DESC, shown.position
) = 1
