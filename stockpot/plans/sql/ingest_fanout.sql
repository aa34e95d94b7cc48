-- uses: catalog_append
SELECT batch_id, count(*) AS lake_copies, count(*) AS catalog_copies
FROM catalog_append
GROUP BY ALL
