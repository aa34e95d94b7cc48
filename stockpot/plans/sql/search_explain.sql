-- uses: hits, request_terms, impacts
SELECT request_id, field, term, doc_key, qtf, tf, df, qtf * impact AS contribution
FROM hits JOIN request_terms USING (request_id) JOIN impacts USING (doc_key, field, term)
WHERE rank = 1
