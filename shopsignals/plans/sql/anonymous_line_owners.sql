SELECT line.feed, line.line_id, line.remote_ip, owner.user_id AS owner_id,
    line.access_ms - owner.access_ms AS age_ms
FROM live_lines AS line
LEFT JOIN user_requests AS owner
    ON owner.remote_ip = line.remote_ip AND line.access_ms - owner.access_ms BETWEEN 0 AND 1800000
WHERE line.user_id IS NULL AND line.access_ts IS NOT NULL AND line.remote_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line.feed, line.line_id ORDER BY age_ms, owner_id) = 1
