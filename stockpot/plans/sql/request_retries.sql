-- uses: request_sets
WITH paired AS (
    SELECT
        request_id,
        lag(request_id) OVER per_user AS previous_id,
        user_id,
        (epoch_us(requested_at) - epoch_us(lag(requested_at) OVER per_user)) / 1e6 AS gap_seconds,
        names,
        lag(names) OVER per_user AS earlier
    FROM request_sets
    WINDOW per_user AS (PARTITION BY user_id ORDER BY requested_at, request_id)
)
SELECT
    * EXCLUDE (names, earlier),
    list_filter(names, lambda name: name NOT IN earlier) AS added,
    list_filter(earlier, lambda name: name NOT IN names) AS removed
FROM paired
WHERE gap_seconds <= 600
