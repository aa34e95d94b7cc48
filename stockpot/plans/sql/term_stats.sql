-- uses: postings_build
SELECT *, ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5)) AS idf
FROM (
    SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf FROM postings_build GROUP BY ALL
)
JOIN (
    SELECT field, count(DISTINCT doc_key) AS n, sum(tf) / n AS avgdl
    FROM postings_build
    GROUP BY field
) USING (field)
