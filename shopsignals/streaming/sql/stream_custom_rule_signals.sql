SELECT batch_no, 'user_keywords' AS topic, user_id AS msg_key, keyword AS msg_value
FROM live_lines
WHERE feed = 'search' AND user_id IS NOT NULL AND keyword IS NOT NULL
GROUP BY batch_no, user_id, keyword
QUALIFY row_number() OVER (PARTITION BY batch_no, user_id ORDER BY count(*) DESC, keyword) = 1
