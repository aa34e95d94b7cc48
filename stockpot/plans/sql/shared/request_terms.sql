-- uses: texts
WITH answers AS (
    SELECT request_id, 'title' AS field, meal_type AS text FROM search_requests
    UNION ALL
    SELECT request_id, 'ingredients', unnest(string_split(groceries, ',')) FROM search_requests
)
SELECT request_id, field, term, count(*) AS qtf
FROM (SELECT request_id, field, unnest(words) AS term FROM answers JOIN texts USING (text))
GROUP BY ALL
