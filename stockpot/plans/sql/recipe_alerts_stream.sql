-- uses: messages, request_sets
WITH named AS (
    SELECT *, list_filter(list_transform(ingredients, lambda item: lower(regexp_replace(replace(
        regexp_replace(item, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))), lambda name: name <> '') AS need
    FROM messages
    WHERE id IS NOT NULL
)
SELECT
    request_id, user_id,
    count(DISTINCT id) AS recipes,
    first(id ORDER BY msg_ts, msg_partition, msg_offset) AS first_id,
    min(msg_ts) AS first_at
FROM request_sets
JOIN named ON msg_ts > requested_at AND len(need) > 0 AND list_has_all(names, need)
GROUP BY request_id, user_id
