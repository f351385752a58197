WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM lower_case_words
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes AS a ON a.doc_id = common.doc_id JOIN sizes AS b ON b.doc_id = other_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
