-- uses: dialog_steps
WITH moves AS (
    SELECT
        stage,
        lead(kind) OVER per_dialog AS next_kind,
        CASE WHEN next_kind = 'text'
            THEN (epoch_us(lead(ts) OVER per_dialog) - epoch_us(ts)) / 1e6 END AS delay
    FROM dialog_steps
    WHERE NOT expires AND (met = 0 OR kind IN ('text', 'cancel'))
    WINDOW per_dialog AS (PARTITION BY dialog ORDER BY turn)
)
SELECT
    step,
    count(moves.stage) AS reached,
    count(delay) AS answered,
    count(*) FILTER (next_kind = 'cancel') AS cancelled,
    reached - count(next_kind) AS waiting,
    list(delay ORDER BY delay)[(answered + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(9 * answered + 9) // 10] AS p90_seconds
FROM (
    VALUES (1, 'groceries'), (2, 'meal_type'), (3, 'prep_time'), (4, 'diet')
) AS steps(stage, step)
LEFT JOIN moves ON moves.stage = steps.stage
GROUP BY step
