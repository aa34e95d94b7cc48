-- uses: hits
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY best_rank) AS rank,
    id, doc_key, score, copies_hit
FROM (
    SELECT
        request_id, id,
        min(rank) AS best_rank,
        arg_min(doc_key, rank) AS doc_key,
        max(score) AS score,
        count(*) AS copies_hit
    FROM hits
    GROUP BY ALL
)
QUALIFY rank <= 5
