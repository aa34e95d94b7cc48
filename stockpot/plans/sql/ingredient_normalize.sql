-- uses: texts
SELECT doc_key, coalesce(found, []) AS names, len(names) AS n_names
FROM recipe_docs
LEFT JOIN (
    SELECT doc_key, list_sort(list(DISTINCT name)) AS found
    FROM (SELECT doc_key, unnest(ingredients) AS text FROM recipe_docs) JOIN texts USING (text)
    GROUP BY doc_key
) USING (doc_key)
