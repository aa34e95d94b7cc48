-- The names of each recipe's newest document, without the empty string.
-- uses: newest_documents, ingredient_normalize
SELECT id, list_filter(names, lambda name: name <> '') AS names
FROM newest_documents JOIN ingredient_normalize USING (doc_key)
