-- uses: fetched_records
WITH donors AS (
    SELECT
        id, fetch_id,
        list_transform(
            list_filter(
                json_extract(
                    record, '$.items[*]'
                ), lambda item: json_type(item, '$.name') = 'VARCHAR'
            ),
            lambda item: json_extract_string(item, '$.name')
        ) AS names
    FROM fetched_records
    WHERE len(names) > 0
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC
    ) = 1
)
SELECT doc_key, id, names AS ingredients, fetch_id
FROM recipe_docs LEFT JOIN donors USING (id)
WHERE recipe_docs.ingredients IS NULL
