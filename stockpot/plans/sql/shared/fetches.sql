-- Every fetch with the records that it delivered.
SELECT
    fetch_id,
    fetched_at,
    time_bucket(INTERVAL 7 DAY, timezone('UTC', fetched_at)::DATE, DATE '2000-01-02') AS week_start,
    http_status,
    CASE WHEN http_status < 400 AND json_valid(body)
        THEN json_extract(body, '$.recipes[*]') ELSE [] END AS records,
    len(records) > 0 AS succeeded
FROM api_responses
