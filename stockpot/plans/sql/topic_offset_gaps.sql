SELECT
    topic, msg_partition,
    lag(msg_offset) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_offset
    ) + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing,
    msg_ts AS resumed_at
FROM topic_messages
QUALIFY missing > 0
