SELECT feed, line_id, readable, user_id,
    CASE WHEN feed = 'search' THEN keyword_tokenizer END AS keyword_tokenizer,
    items,
    CASE WHEN feed = 'cart' THEN product_id END AS product_id,
    CASE WHEN feed = 'cart' THEN checked END AS checked,
    CASE WHEN feed = 'cart' THEN quantity END AS quantity,
    CASE WHEN feed = 'search' THEN order_by END AS order_by,
    CASE WHEN feed = 'search' THEN page END AS page,
    CASE WHEN feed = 'search' THEN keyword END AS keyword,
    CASE WHEN feed = 'search' THEN reverse END AS reverse
FROM live_lines
