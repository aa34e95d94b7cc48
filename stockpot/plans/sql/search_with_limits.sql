-- uses: texts, hits, postings_build
WITH limits AS (
    SELECT
        request_id,
        d.name AS diet,
        try_cast(regexp_extract(p.name, '^[0-9]{1,4}$') AS INTEGER) AS minutes
    FROM search_requests AS r
    LEFT JOIN texts AS d ON d.text = r.diet
    LEFT JOIN texts AS p ON p.text = r.prep_time
),
unfit AS (
    SELECT DISTINCT doc_key, d.name AS diet
    FROM diet_rules AS r
    JOIN texts AS d ON d.text = r.diet
    JOIN texts AS b ON b.text = r.banned_term
    JOIN postings_build ON field = 'ingredients' AND term = b.name
),
best AS (
    SELECT request_id, doc_key, id, score
    FROM hits
    JOIN limits USING (request_id)
    LEFT JOIN recipe_labels USING (doc_key)
    ANTI JOIN unfit USING (doc_key, diet)
    WHERE coalesce(prep_minutes <= minutes, true)
    QUALIFY rank = min(rank) OVER (PARTITION BY request_id)
)
SELECT request_id, doc_key, id, score FROM search_requests LEFT JOIN best USING (request_id)
