-- levenshtein counts bytes, so each pair of names is first spelt in one-byte characters.
-- uses: checked_documents, pantry_missing
WITH spare AS (
    SELECT
        check_id,
        unnest(list_filter(at_hand, lambda name: name <> '' AND name NOT IN need)) AS have_name
    FROM checked_documents
),
compared AS (
    SELECT
        *,
        array_to_string(list_distinct(string_split(ingredient || have_name, '')), '') AS letters,
        array_to_string(
            list_transform(range(1, 128), lambda code: chr(code::INTEGER)), ''
        ) AS plain,
        levenshtein(
            translate(ingredient, letters, plain), translate(have_name, letters, plain)
        ) AS distance
    FROM pantry_missing JOIN spare USING (check_id)
)
SELECT check_id, ingredient, have_name, distance
FROM compared
WHERE distance <= 2 AND 2 * distance < length(ingredient)
QUALIFY row_number() OVER (PARTITION BY check_id, ingredient ORDER BY distance, have_name) = 1
