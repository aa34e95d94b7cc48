-- uses: messages
SELECT
    to_timestamp(floor(epoch(msg_ts) / 3600) * 3600) AS window_start,
    count(*) AS messages,
    count(*) - count(id) AS rejected,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
    2 * count(id) < count(*) AS alert
FROM messages
GROUP BY window_start
