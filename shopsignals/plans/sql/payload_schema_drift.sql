WITH declared(feed, field, expected) AS (
    VALUES ('search', 'user_id', 'string'), ('search', 'client_args', 'object'),
        ('search', 'keyword_tokenizer', 'array'), ('search', 'items', 'array'),
        ('detail', 'user_id', 'string'), ('detail', 'items', 'array'),
        ('cart', 'user_id', 'string'), ('cart', 'items', 'array'), ('cart', 'product_id', 'string'),
        ('cart', 'checked', 'string'), ('cart', 'quantity', 'string')
), entries AS (
    SELECT feed, batch_no, unnest(json_keys(payload)) AS field,
        lower(unnest(json_type(payload, '$.*'))) AS type_name
    FROM live_lines
), seen AS (
    SELECT feed, field,
        CASE WHEN type_name = 'varchar' THEN 'string'
            WHEN type_name IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE type_name
        END AS json_type,
        count(*) AS lines, min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM entries GROUP BY ALL
)
SELECT seen.*,
    CASE WHEN expected IS NULL THEN 'unknown'
        WHEN seen.json_type IN ('null', expected) THEN 'ok'
        ELSE 'other_type'
    END AS status
FROM seen LEFT JOIN declared USING (feed, field)
