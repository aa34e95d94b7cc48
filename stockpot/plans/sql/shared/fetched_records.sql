-- uses: fetches
SELECT
    * EXCLUDE (element),
    coalesce(element, 'null'::JSON) AS record,
    CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(element ->> '$.id' AS INTEGER) END AS id
FROM (
    SELECT
        fetch_id,
        fetched_at,
        week_start,
        unnest(range(len(records))) AS pos,
        unnest(records) AS element
    FROM fetches
)
