-- uses: request_terms, term_stats
SELECT request_id, field, term, qtf, coalesce(df, 0) AS documents
FROM request_terms LEFT JOIN term_stats USING (field, term)
