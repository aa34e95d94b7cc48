-- Every document that shares a word with a request, ranked.
-- uses: request_terms, impacts
SELECT
    request_id, doc_key, id,
    round(sum(qtf * impact), 6) AS score,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id, doc_key) AS rank
FROM request_terms JOIN impacts USING (field, term)
GROUP BY request_id, doc_key, id
