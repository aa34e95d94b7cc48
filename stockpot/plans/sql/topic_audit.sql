-- uses: messages
SELECT
    coalesce(msg_partition::VARCHAR, 'total') AS scope,
    count(*) AS messages,
    count(*) - count(msg_value) AS null_values,
    count(*) FILTER (NOT valid_utf8) AS undecodable,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM messages
GROUP BY ROLLUP (msg_partition)
