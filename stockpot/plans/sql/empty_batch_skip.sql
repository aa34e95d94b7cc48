-- uses: messages
SELECT
    msg_day::VARCHAR AS batch_id,
    count(*) AS messages,
    count(id) AS lake_lines,
    count(id) > 0 AS written
FROM messages
GROUP BY msg_day
