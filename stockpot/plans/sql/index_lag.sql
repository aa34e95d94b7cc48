-- uses: messages
WITH marked AS (
    SELECT
        msg_partition, msg_offset, msg_ts,
        CASE WHEN id IS NOT NULL THEN doc_key IN (SELECT doc_key FROM recipe_docs) END AS stored
    FROM messages
)
SELECT
    msg_partition,
    count(*) AS messages,
    count(*) FILTER (stored) AS indexed,
    count(*) FILTER (NOT stored) AS pending,
    count(*) FILTER (NOT stored AND msg_offset < front) AS skipped,
    min(msg_ts) FILTER (NOT stored) AS oldest_pending_ts
FROM (
    SELECT *, max(msg_offset) FILTER (stored) OVER (PARTITION BY msg_partition) AS front FROM marked
)
GROUP BY msg_partition
