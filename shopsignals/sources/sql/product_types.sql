SELECT type_id, token AS product_id FROM merge_type_tokens WHERE type_id IS NOT NULL AND token <> ''
