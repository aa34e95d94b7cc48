-- uses: fetches, fetched_records
WITH deliveries AS (
    SELECT week_start, min(week_start) OVER (PARTITION BY id) AS first_week
    FROM (SELECT DISTINCT id, week_start FROM fetched_records WHERE id IS NOT NULL)
)
SELECT
    week_start,
    count(*) AS fetches,
    count(*) - count(http_status) AS no_answer,
    count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) FILTER (f.succeeded) AS succeeded,
    count(*) FILTER (http_status < 400 AND NOT f.succeeded) AS unusable,
    sum(len(records))::BIGINT AS records,
    (SELECT count(*) FROM deliveries AS d WHERE d.week_start = f.week_start) AS distinct_ids,
 
        
        (SELECT count(*) FROM deliveries AS d WHERE d.week_start = f.week_start AND first_week = d.week_start)
        AS new_ids
FROM fetches AS f
GROUP BY week_start
