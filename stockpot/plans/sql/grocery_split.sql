-- uses: texts
SELECT request_id, pos, stripped AS item
FROM (
    SELECT request_id, unnest(range(len(pieces))) AS pos, unnest(pieces) AS text
    FROM (SELECT request_id, string_split(groceries, ',') AS pieces FROM search_requests)
)
JOIN texts USING (text)
