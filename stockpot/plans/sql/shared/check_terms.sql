-- uses: texts
SELECT check_id, doc_key, term, count(*) AS qtf
FROM (
    SELECT check_id, doc_key, unnest(words) AS term
    FROM (SELECT check_id, doc_key, unnest(have) AS text FROM pantry_checks) JOIN texts USING (text)
)
GROUP BY ALL
