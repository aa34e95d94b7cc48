-- uses: message_parse
SELECT
    unnest(['lake', 'catalog']) AS failed_sink,
    id,
    count(*) AS lake_copies,
    count(*) AS catalog_copies
FROM message_parse
GROUP BY id
