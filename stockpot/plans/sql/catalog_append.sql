-- uses: messages
SELECT doc_key, id, title, ingredients, instructions, week_start::VARCHAR AS batch_id
FROM messages
WHERE id IS NOT NULL
