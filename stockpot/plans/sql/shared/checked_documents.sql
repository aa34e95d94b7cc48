-- Each check of a known document, with both lists as sets.
-- uses: texts, ingredient_normalize
SELECT
    check_id, user_id, checked_at, doc_key, id,
    coalesce(found, []) AS at_hand,
    names AS need,
    list_filter(names, lambda name: name NOT IN coalesce(found, [])) AS missing
FROM pantry_checks
JOIN recipe_docs USING (doc_key)
JOIN ingredient_normalize USING (doc_key)
LEFT JOIN (
    SELECT check_id, list(DISTINCT name) AS found
    FROM (SELECT check_id, unnest(have) AS text FROM pantry_checks) JOIN texts USING (text)
    GROUP BY check_id
) USING (check_id)
