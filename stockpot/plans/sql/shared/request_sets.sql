-- Each request's groceries as a set, with the empty string (items) and without it (names).
-- uses: texts
SELECT r.*, coalesce(found, []) AS items, list_filter(items, lambda name: name <> '') AS names
FROM search_requests AS r
LEFT JOIN (
    SELECT request_id, list_sort(list(DISTINCT name)) AS found
    FROM (SELECT request_id, unnest(string_split(groceries, ',')) AS text FROM search_requests)
    JOIN texts USING (text)
    GROUP BY request_id
) USING (request_id)
