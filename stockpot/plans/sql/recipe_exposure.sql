-- uses: search_top_hits
SELECT
    id,
    count(*) FILTER (rank = 1) AS best_for,
    count(DISTINCT request_id) AS listed_for,
    count(DISTINCT user_id) AS users,
    min(rank) AS best_rank
FROM (SELECT DISTINCT id FROM recipe_docs)
LEFT JOIN search_top_hits USING (id)
LEFT JOIN search_requests USING (request_id)
GROUP BY id
