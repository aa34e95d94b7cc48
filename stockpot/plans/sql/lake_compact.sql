-- uses: lake_lines
SELECT
    week_start,
    count(DISTINCT object_name) AS objects,
    count(*) FILTER (id IS NULL AND regexp_matches(text, '[^\pZ\t-\r\x1c-\x1f\x85]')) AS damaged,
    count(id) AS lake_rows,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT batch_id) FILTER (id IS NOT NULL) AS batches
FROM lake_lines
GROUP BY week_start
