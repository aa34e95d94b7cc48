-- uses: search_best_match
SELECT request_id, user_id, id IS NOT NULL AS matched, reply
FROM search_requests JOIN search_best_match USING (request_id)
