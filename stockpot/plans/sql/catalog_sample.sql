SELECT doc_key, id, title, ingredients, instructions FROM recipe_docs ORDER BY id, doc_key LIMIT 5
