-- uses: messages
SELECT
    week_start::VARCHAR AS batch_id,
    count(*) AS messages,
    count(id) AS lake_lines,
    count(id) FILTER (ingredients IS NOT NULL) AS lines_with_ingredients,
    count(id) > 0 AS written
FROM messages
GROUP BY week_start
