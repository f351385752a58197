WITH messages AS (
    SELECT *, coalesce(msg_offset - max(msg_offset) OVER earlier - 1, 0) AS hole,
        msg_ts < max(msg_ts) OVER earlier AS is_backwards
    FROM (
        SELECT topic, msg_partition, msg_offset, msg_ts, count(*) AS fetches
        FROM signal_messages GROUP BY ALL
    )
    WINDOW earlier AS (
        PARTITION BY topic, msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS messages, sum(fetches - 1)::BIGINT AS repeats, count(*) FILTER (hole > 0) AS holes,
    sum(hole)::BIGINT AS missing, max(hole) AS longest_hole,
    count(*) FILTER (is_backwards) AS out_of_order
FROM messages GROUP BY ALL
