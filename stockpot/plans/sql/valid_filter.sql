-- uses: messages
SELECT msg_partition, count(id) AS kept, count(*) - count(id) AS dropped FROM messages GROUP BY ALL
