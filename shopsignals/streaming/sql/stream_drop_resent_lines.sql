SELECT line_id, batch_no, received_at FROM raw_lines WHERE feed = 'detail'
QUALIFY row_number() OVER (PARTITION BY value ORDER BY batch_no, received_at, line_id) = 1
