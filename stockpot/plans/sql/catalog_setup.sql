SELECT
    unnest(['id', 'title', 'ingredients', 'instructions']) AS field,
    unnest(['int', 'string', 'array<string>', 'string']) AS data_type,
    unnest([false, true, true, true]) AS full_text,
    count(*) AS documents,
    unnest([count(id), count(title), count(ingredients), count(instructions)]) AS filled
FROM recipe_docs
