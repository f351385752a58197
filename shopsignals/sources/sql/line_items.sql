-- One row per element of every line's items, nulls included.
SELECT * EXCLUDE (product_id, items, value, payload, response_info, response_info_data),
    unnest(items) AS product_id, generate_subscripts(items, 1)::INT AS position
FROM parsed_lines
