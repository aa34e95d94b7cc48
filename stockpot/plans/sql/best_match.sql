-- uses: hits
SELECT request_id, id, title, score FROM hits JOIN recipe_docs USING (doc_key, id) WHERE rank = 1
