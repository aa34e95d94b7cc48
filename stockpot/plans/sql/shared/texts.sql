-- Every text of the tables: stripped, as a name (stripped and lower-cased) and as words.
-- The two replacements are the cases in which Unicode lower-casing is not letter by letter.
WITH distinct_texts AS (
    SELECT unnest([title, instructions] || coalesce(ingredients, [])) AS text FROM recipe_docs
    UNION SELECT unnest(have) FROM pantry_checks
    UNION SELECT unnest([meal_type, prep_time, diet]) FROM search_requests
    UNION SELECT unnest(string_split(groceries, ',')) FROM search_requests
    UNION SELECT unnest([diet, banned_term]) FROM diet_rules
    UNION SELECT unnest([ingredient, stand_in]) FROM cook_swaps
)
SELECT
    text,
    regexp_replace(
        text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS stripped,
    lower(regexp_replace(replace(stripped, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS name,
    regexp_extract_all(name, '[\pL\pM\pN_]+(?:[''’.][\pL\pM\pN_]+)*') AS words
FROM distinct_texts
WHERE text IS NOT NULL
