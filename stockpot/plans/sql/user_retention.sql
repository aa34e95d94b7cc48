WITH visits AS (
    SELECT DISTINCT
        user_id,
        time_bucket(INTERVAL 7 DAY, timezone('UTC', requested_at)::DATE, DATE '2000-01-02') AS week
    FROM search_requests
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM visits
    GROUP BY user_id
)
SELECT
    cohort_week,
    (week - cohort_week) // 7 AS weeks_later,
    count(*) AS active_users,
    cohort_users,
    count(*) / cohort_users AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
