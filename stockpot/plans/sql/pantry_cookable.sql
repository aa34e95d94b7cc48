-- uses: shortfalls
SELECT
    request_id,
    count(id) AS cookable,
    first(id ORDER BY matched DESC, id) AS fullest_id,
    max(matched) AS fullest_size
FROM search_requests LEFT JOIN (FROM shortfalls WHERE len(missing) = 0) USING (request_id)
GROUP BY request_id
