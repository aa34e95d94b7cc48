-- uses: search_top_hits, request_sets, ingredient_normalize
WITH compared AS (
    SELECT
        request_id, rank AS search_rank, doc_key,
        list_filter(d.names, lambda name: name NOT IN items) AS missing,
        len(d.names) - len(missing) AS matched
    FROM search_top_hits
    JOIN request_sets USING (request_id)
    JOIN ingredient_normalize AS d USING (doc_key)
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY matched = 0, len(missing), matched DESC, search_rank
    ) AS pantry_rank,
    search_rank, doc_key, matched, missing
FROM compared
