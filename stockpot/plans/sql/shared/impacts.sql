-- What each posting adds to the score for one occurrence of its term in a request.
-- uses: postings_build, term_stats
SELECT
    doc_key,
    id,
    field,
    term,
    tf,
    df,
    idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS impact
FROM postings_build JOIN term_stats USING (field, term) JOIN recipe_docs USING (doc_key)
