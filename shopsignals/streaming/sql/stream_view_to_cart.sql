SELECT added.line_id, added.user_id, added.product_id, viewed.line_id AS view_line_id,
    added.access_ms - viewed.access_ms AS delay_ms
FROM cart_actions AS added
LEFT JOIN timed_views AS viewed
    ON viewed.user_id = added.user_id AND viewed.product_id = added.product_id
    AND added.access_ms - viewed.access_ms BETWEEN 0 AND 1800000
WHERE added.action = 'add' AND added.access_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY added.line_id ORDER BY delay_ms, view_line_id DESC) = 1
