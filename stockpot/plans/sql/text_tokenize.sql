-- uses: texts
WITH fields AS (
    SELECT
        doc_key,
        unnest(['title', 'ingredients', 'instructions']) AS field,
        unnest([[title], list_append(ingredients, NULL), [instructions]]) AS parts
    FROM recipe_docs
)
SELECT doc_key, field, flatten(list(coalesce(words, []) ORDER BY part)) AS tokens
FROM (
    SELECT doc_key, field, unnest(parts) AS text, generate_subscripts(parts, 1) AS part FROM fields
)
LEFT JOIN texts USING (text)
GROUP BY doc_key, field
