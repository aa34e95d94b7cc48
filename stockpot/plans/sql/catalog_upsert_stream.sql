-- uses: messages
SELECT
    id, doc_key, title, ingredients, instructions,
    msg_ts AS as_of,
    min(msg_ts) OVER (PARTITION BY id) AS first_seen
FROM messages
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
