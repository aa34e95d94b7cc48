-- uses: shortfalls
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY len(missing), matched DESC, id) AS rank,
    id, matched, missing
FROM shortfalls
QUALIFY rank <= 3
