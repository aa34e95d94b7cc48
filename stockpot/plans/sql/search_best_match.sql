-- uses: hits, recipe_card
SELECT
    request_id, doc_key, id, score,
    coalesce(
        'Best match: ' || card,
        'Sorry, no recipes found for your criteria. Try different groceries or meal type.'
    ) AS reply
FROM search_requests
LEFT JOIN (FROM hits WHERE rank = 1) USING (request_id)
LEFT JOIN recipe_card USING (doc_key)
