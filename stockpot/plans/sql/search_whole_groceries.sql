-- uses: texts, newest_documents
WITH spaced AS (
    SELECT text, ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM texts WHERE len(words) > 0
),
asked AS (
    SELECT DISTINCT request_id, phrase
    FROM (SELECT request_id, unnest(string_split(groceries, ',')) AS text FROM search_requests)
    JOIN spaced USING (text)
),
held AS (
    SELECT DISTINCT id, elements, wanted.phrase
    FROM (
        SELECT id, len(ingredients) AS elements, unnest(ingredients) AS text FROM newest_documents
    )
    JOIN spaced USING (text)
    JOIN (SELECT DISTINCT phrase FROM asked) AS wanted ON contains(spaced.phrase, wanted.phrase)
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, elements, id) AS rank,
    id,
    count(*) AS phrases,
    elements
FROM asked JOIN held USING (phrase)
GROUP BY request_id, id, elements
QUALIFY rank <= 5
