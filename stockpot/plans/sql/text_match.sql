-- uses: check_terms, postings_build
WITH found AS (SELECT check_id, field FROM check_terms JOIN postings_build USING (doc_key, term))
SELECT
    check_id,
    check_id IN (SELECT check_id FROM found WHERE field = 'title') AS in_title,
    check_id IN (SELECT check_id FROM found WHERE field = 'ingredients') AS in_ingredients
FROM pantry_checks SEMI JOIN recipe_docs USING (doc_key)
