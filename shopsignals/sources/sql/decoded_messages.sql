WITH texts AS (
    SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_ts)) AS msg_ts,
        try(decode(msg_key)) AS key, try(decode(msg_value)) AS text,
        CASE WHEN text IS NULL OR (msg_key IS NOT NULL AND key IS NULL) THEN 'bad'
            WHEN NOT starts_with(text, '{') THEN 'product'
            WHEN json_valid(text) THEN 'search'
            ELSE 'bad'
        END AS kind,
        CASE WHEN kind = 'search' THEN text END AS payload
    FROM signal_messages
)
SELECT topic, msg_partition, msg_offset, msg_ts, kind,
    CASE WHEN kind <> 'bad' THEN key END AS user_id,
    CASE WHEN kind = 'product' THEN text END AS product_id,
    CASE WHEN json_type(payload, '$.items') = 'ARRAY'
        THEN json_extract_string(payload, '$.items[*]') END AS items,
    CASE WHEN json_type(payload, '$.browsing_time') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(payload, '$.browsing_time') AS BIGINT)
    END AS browsing_time
FROM texts
