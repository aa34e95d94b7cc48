-- uses: checked_documents, recipe_card
SELECT
    check_id, id,
    len(need) - len(missing) AS matched,
    missing,
    CASE WHEN len(missing) = 0 THEN card
        ELSE concat(
            card, chr(10), 'Missing ingredients: ', array_to_string(missing, ', ')
        ) END AS card
FROM checked_documents JOIN recipe_card USING (doc_key)
