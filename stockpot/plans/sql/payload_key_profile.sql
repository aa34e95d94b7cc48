-- uses: fetched_records
SELECT
    member.key AS key_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    member.key IN ('id', 'title', 'ingredients', 'instructions') AS in_schema
FROM fetched_records, json_each(record) AS member
WHERE starts_with(record::VARCHAR, '{')
GROUP BY ALL
