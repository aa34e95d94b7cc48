-- uses: fetched_records
SELECT fetch_id, pos, id, len(list_distinct(json_keys(record))) AS n_keys, record::VARCHAR AS record
FROM fetched_records
