-- uses: request_terms, postings_build
WITH sizes AS (
    SELECT request_id, field, count(*) AS n, avg(dl) AS avgdl
    FROM (SELECT DISTINCT doc_key, field, dl FROM postings_build WHERE field <> 'instructions')
    JOIN recipe_docs USING (doc_key)
    JOIN search_requests ON indexed_at <= requested_at
    GROUP BY ALL
),
matches AS MATERIALIZED (
    SELECT request_id, doc_key, field, term, qtf, tf, dl, requested_at
    FROM request_terms
    JOIN search_requests USING (request_id)
    JOIN postings_build USING (field, term)
),
shared AS (
    SELECT matches.*, id, count(*) OVER (PARTITION BY request_id, field, term) AS df
    FROM matches JOIN recipe_docs USING (doc_key)
    WHERE indexed_at <= requested_at
),
best AS (
    SELECT request_id, doc_key, id, round(sum(
        qtf * ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5))
        * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
    ), 6) AS score
    FROM shared JOIN sizes USING (request_id, field)
    GROUP BY request_id, doc_key, id
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id, doc_key) = 1
)
SELECT
    request_id,
    (SELECT count(*) FROM recipe_docs WHERE indexed_at <= requested_at) AS visible_docs,
    doc_key, id, score
FROM search_requests LEFT JOIN best USING (request_id)
