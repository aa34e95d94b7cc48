-- uses: request_sets
SELECT
    to_timestamp((floor(epoch(requested_at) / 86400) - age) * 86400) AS window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, grocery) AS rank,
    grocery,
    count(*) AS requests
FROM (
    SELECT *, unnest(range(7)) AS age
    FROM (SELECT requested_at, unnest(names) AS grocery FROM request_sets)
)
GROUP BY window_start, grocery
QUALIFY rank <= 10
