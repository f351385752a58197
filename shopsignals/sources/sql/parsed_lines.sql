-- DuckDB reads strict JSON. Single quotes are converted for it; trailing text and repeated keys
-- are beyond this definition and have tests of their own.
WITH payloads AS (
    SELECT *, translate(response_info_data, '<>', '') AS text,
        CASE WHEN NOT regexp_matches(text, '^\s*\{') THEN NULL
            WHEN json_valid(text) THEN text
            WHEN json_valid(replace(text, '''', '"')) THEN replace(text, '''', '"')
        END AS payload
    FROM split_lines
)
SELECT * EXCLUDE (text),
    payload IS NOT NULL AS readable,
    json_extract_string(payload, '$.user_id') AS user_id,
    json_extract_string(payload, '$.client_args.order_by') AS order_by,
    json_extract_string(payload, '$.client_args.page') AS page,
    json_extract_string(payload, '$.client_args.keyword') AS keyword,
    json_extract_string(payload, '$.client_args.reverse') AS reverse,
    CASE WHEN json_type(payload, '$.keyword_tokenizer') = 'ARRAY'
        THEN json_extract_string(payload, '$.keyword_tokenizer[*]') END AS keyword_tokenizer,
    CASE WHEN json_type(payload, '$.items') = 'ARRAY'
        THEN json_extract_string(payload, '$.items[*]') END AS items,
    json_extract_string(payload, '$.product_id') AS product_id,
    json_extract_string(payload, '$.checked') AS checked,
    json_extract_string(payload, '$.quantity') AS quantity
FROM payloads
