-- uses: newest_documents, catalog_upsert_stream
SELECT *
FROM (
    SELECT id, doc_key, title, ingredients, instructions, indexed_at AS as_of, 'kept' AS action
    FROM newest_documents
    UNION ALL
    SELECT
        * EXCLUDE (first_seen),
        CASE WHEN id IN (SELECT id FROM recipe_docs) THEN 'updated' ELSE 'inserted' END
    FROM catalog_upsert_stream
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, action <> 'kept') = 1
