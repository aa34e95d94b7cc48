-- A run of failures and the success that ends it have the same number of successes before them.
-- uses: fetches
SELECT
    first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
    min(fetched_at) AS started_at,
    count(*) FILTER (NOT succeeded) AS failures,
    max(fetched_at) FILTER (succeeded) AS recovered_at
FROM (
    SELECT
        *,
        sum(succeeded::INTEGER) OVER (ORDER BY fetched_at, fetch_id) - succeeded::INTEGER AS run
    FROM fetches
)
GROUP BY run
HAVING failures > 0
