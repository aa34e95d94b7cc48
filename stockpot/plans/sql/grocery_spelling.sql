-- levenshtein counts bytes, so each pair of words is first spelt in one-byte characters.
-- uses: request_terms, term_stats
WITH known AS (SELECT term AS suggestion, df FROM term_stats WHERE field = 'ingredients'),
unknown AS (
    SELECT term, count(*) AS requests
    FROM request_terms
    WHERE field = 'ingredients' AND term NOT IN (SELECT suggestion FROM known)
    GROUP BY term
),
compared AS (
    SELECT
        term, suggestion, df,
        array_to_string(list_distinct(string_split(term || suggestion, '')), '') AS letters,
        array_to_string(
            list_transform(range(1, 128), lambda code: chr(code::INTEGER)), ''
        ) AS plain,
        levenshtein(
            translate(term, letters, plain), translate(suggestion, letters, plain)
        ) AS distance
    FROM unknown JOIN known ON abs(length(term) - length(suggestion)) <= 2
)
SELECT term, requests, suggestion, distance
FROM unknown
LEFT JOIN (
    FROM compared
    WHERE distance <= CASE WHEN length(term) > 5 THEN 2 WHEN length(term) >= 3 THEN 1 END
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY distance, df DESC, suggestion) = 1
) USING (term)
