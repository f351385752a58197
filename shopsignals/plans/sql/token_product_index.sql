WITH listed AS (
    SELECT DISTINCT line_id, product_id, clicked AS is_clicked,
        lower(unnest(keyword_tokenizer)) AS token
    FROM clicked_impressions
), counts AS (
    SELECT token, product_id, count(*) FILTER (is_clicked) AS clicked, count(*) AS searches
    FROM listed WHERE token <> '' GROUP BY ALL
)
SELECT token, (row_number() OVER best_first)::INT AS place, product_id, clicked, searches
FROM counts WHERE clicked > 0
WINDOW best_first AS (PARTITION BY token ORDER BY clicked DESC, searches, product_id)
QUALIFY place <= 10
