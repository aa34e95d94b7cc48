-- uses: message_parse
SELECT *, 'airflow_batch_0' AS batch_id, count(*) OVER (PARTITION BY id) AS lake_copies
FROM message_parse
