SELECT type_id, unnest(string_split(value, ',')) AS token
FROM (SELECT * FROM type_lists_main UNION ALL SELECT * FROM type_lists_extra)
