-- uses: check_terms, impacts
SELECT check_id, doc_key, count(*) AS terms, round(sum(qtf * impact), 6) AS score
FROM check_terms JOIN impacts USING (doc_key, term)
WHERE field = 'ingredients'
GROUP BY ALL
