-- uses: message_parse
SELECT doc_key, id, title, ingredients, instructions, batch_id FROM recipe_docs
UNION ALL
SELECT *, 'rescan' FROM message_parse ANTI JOIN recipe_docs USING (doc_key)
