-- uses: newest_documents
SELECT id, doc_key, title, ingredients, instructions, indexed_at, copies, contents
FROM newest_documents
JOIN (
    SELECT id, count(*) AS copies, count(DISTINCT (title, ingredients, instructions)) AS contents
    FROM recipe_docs
    GROUP BY id
) USING (id)
