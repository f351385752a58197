WITH intact AS (
    SELECT *, value[strpos(value, ' ~ <') + 4 : length(value) - 2] AS text,
        CASE WHEN NOT regexp_matches(text, '^\s*\{') THEN NULL
            WHEN json_valid(text) THEN text
            WHEN json_valid(replace(text, '''', '"')) THEN replace(text, '''', '"')
        END AS whole
    FROM live_lines
    WHERE feed = 'search' AND ends_with(value, '>`') AND contains(value, ' ~ <')
), readings AS (
    SELECT *, json_extract_string(whole, '$.user_id') AS whole_user,
        json_extract_string(whole, '$.client_args.keyword') AS whole_keyword,
        CASE WHEN json_type(whole, '$.items') = 'ARRAY'
            THEN json_extract_string(whole, '$.items[*]') END AS whole_items
    FROM intact WHERE whole IS NOT NULL
)
SELECT line_id, whole_user AS user_id, whole_keyword AS keyword, whole_items AS items,
    NOT readable AS was_lost
FROM readings
WHERE whole_user IS DISTINCT FROM readings.user_id
    OR whole_keyword IS DISTINCT FROM readings.keyword
    OR whole_items IS DISTINCT FROM readings.items
