-- uses: request_terms, postings_build
SELECT
    request_id,
    count(DISTINCT doc_key) FILTER (field = 'title') AS title_hits,
    count(DISTINCT doc_key) FILTER (field = 'ingredients') AS ingredient_hits,
    count(DISTINCT doc_key) AS total_hits
FROM search_requests
LEFT JOIN (request_terms JOIN postings_build USING (field, term)) USING (request_id)
GROUP BY request_id
