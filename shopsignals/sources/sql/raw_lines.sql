-- The three live feeds and the stored files in one table.
SELECT feed, line_id, batch_no, make_timestamp(epoch_us(received_at)) AS received_at, value
FROM (
    SELECT 'search' AS feed, * FROM search_log
    UNION ALL SELECT 'detail', * FROM detail_log
    UNION ALL SELECT 'cart', * FROM cart_log
)
UNION ALL BY NAME
SELECT DISTINCT 'stored' AS feed, file_name, line_no, value FROM stored_log
