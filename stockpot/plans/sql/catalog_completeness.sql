-- uses: postings_build
WITH worded AS (
    SELECT batch_id, id, coalesce(list(DISTINCT field) FILTER (field IS NOT NULL), []) AS fields
    FROM recipe_docs LEFT JOIN postings_build USING (doc_key)
    GROUP BY doc_key, batch_id, id
)
SELECT
    batch_id,
    count(*) AS documents,
    count(DISTINCT id) AS distinct_ids,
    count(*) FILTER ('title' NOT IN fields) AS void_title,
    count(*) FILTER ('ingredients' NOT IN fields) AS void_ingredients,
    count(*) FILTER ('instructions' NOT IN fields) AS void_instructions,
    count(*) FILTER ('title' NOT IN fields AND 'ingredients' NOT IN fields) AS unsearchable
FROM worded
GROUP BY batch_id
