SELECT
    topic, msg_partition, msg_offset, msg_ts,
    msg_key IS NOT NULL AS has_key,
    octet_length(msg_value) AS value_bytes
FROM topic_messages
WHERE topic = 'recipes'
