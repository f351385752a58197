SELECT shown.*, EXISTS (
    SELECT 1 FROM timed_views AS viewed
    WHERE viewed.user_id = shown.user_id AND viewed.product_id = shown.product_id
        AND viewed.access_ms - shown.access_ms BETWEEN 0 AND 1800000
) AS clicked
FROM shown_products AS shown
WHERE access_ts IS NOT NULL AND user_id IS NOT NULL
