WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1:i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 13)
), occurrences AS (
    SELECT d.id AS doc_id, i.id AS item_id, unnest(range(d.place, d.place + d.width)) AS hit
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM occurrences GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
