-- uses: ingest_sink_recovery
SELECT
    failed_sink, id,
    CASE WHEN failed_sink = 'lake' THEN 0 ELSE lake_copies END AS lake_copies,
    CASE WHEN failed_sink = 'catalog' THEN 0 ELSE catalog_copies END AS catalog_copies
FROM ingest_sink_recovery
