-- uses: messages
SELECT
    doc_key, msg_ts, value_bytes,
    CASE
        WHEN coalesce(value_bytes, 0) = 0 THEN 'no_value'
        WHEN object IS NULL THEN 'not_object'
        WHEN (object ->> '$.id') IS NULL THEN 'no_id'
        ELSE 'bad_id'
    END AS reason
FROM messages
WHERE id IS NULL
