-- uses: text_tokenize
SELECT doc_key, field, term, count(*) AS tf, dl
FROM (SELECT doc_key, field, len(tokens) AS dl, unnest(tokens) AS term FROM text_tokenize)
GROUP BY ALL
