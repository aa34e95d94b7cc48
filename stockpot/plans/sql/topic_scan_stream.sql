-- uses: topic_scan_batch
SELECT * FROM topic_scan_batch
