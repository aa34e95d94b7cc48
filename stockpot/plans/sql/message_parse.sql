-- uses: messages
SELECT doc_key, id, title, ingredients, instructions FROM messages WHERE id IS NOT NULL
