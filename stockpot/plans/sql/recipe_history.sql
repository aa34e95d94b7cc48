WITH compared AS (
    SELECT
        *,
        (title, ingredients, instructions) IS DISTINCT FROM
            lag((title, ingredients, instructions)) OVER by_age AS opens,
        ingredients IS DISTINCT FROM lag(ingredients, 1, ingredients) OVER by_age AS changed
    FROM recipe_docs
    WINDOW by_age AS (PARTITION BY id ORDER BY indexed_at, doc_key)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY indexed_at, doc_key) AS version
    FROM compared
),
counted AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS copies FROM numbered)
SELECT
    id, version, doc_key,
    indexed_at AS valid_from,
    lead(indexed_at) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    copies,
    changed AS ingredients_changed
FROM counted
WHERE opens
