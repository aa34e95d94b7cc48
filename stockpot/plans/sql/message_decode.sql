-- uses: messages
SELECT topic, msg_partition, msg_offset, text, value_bytes, valid_utf8 FROM messages
