-- uses: lake_lines, lake_restore
WITH stored AS (SELECT batch_id, id, title, ingredients, instructions FROM recipe_docs),
tagged AS (
    SELECT batch_id, 'line' AS tag FROM lake_lines
    UNION ALL SELECT batch_id, 'lake' FROM lake_restore
    UNION ALL SELECT batch_id, 'catalog' FROM recipe_docs
    UNION ALL SELECT batch_id, 'lake only' FROM (FROM lake_restore EXCEPT ALL FROM stored)
    UNION ALL SELECT batch_id, 'catalog only' FROM (FROM stored EXCEPT ALL FROM lake_restore)
)
SELECT
    batch_id,
    count(*) FILTER (tag = 'lake') AS lake_rows,
    count(*) FILTER (tag = 'catalog') AS catalog_rows,
    count(*) FILTER (tag = 'lake only') AS lake_only,
    count(*) FILTER (tag = 'catalog only') AS catalog_only,
    CASE
        WHEN NOT bool_or(tag = 'line') THEN 'no_object'
        WHEN catalog_rows = 0 THEN 'no_documents'
        WHEN lake_only + catalog_only > 0 THEN 'differs'
        ELSE 'equal'
    END AS status
FROM tagged
GROUP BY batch_id
