-- The live lines that have both a time and a user.
SELECT * FROM live_lines WHERE access_ts IS NOT NULL AND user_id IS NOT NULL
