SELECT * FROM (
    SELECT * REPLACE (
        trim(regexp_replace(lower(keyword), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS keyword
    )
    FROM live_lines WHERE feed = 'search' AND successful
)
WHERE keyword <> ''
