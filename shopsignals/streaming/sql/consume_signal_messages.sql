SELECT DISTINCT * EXCLUDE (msg_ts) FROM decoded_messages
