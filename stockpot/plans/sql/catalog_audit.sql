-- uses: catalog_sample, catalog_count
SELECT *, (FROM catalog_count) AS total_docs FROM catalog_sample
