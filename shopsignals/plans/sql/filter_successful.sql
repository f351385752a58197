SELECT * FROM detail_events WHERE log_level = 'INFO' AND message = 'OK'
