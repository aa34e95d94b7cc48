-- uses: checked_documents
WITH stocked AS (
    SELECT
        user_id, id, need,
        time_bucket(
            INTERVAL 7 DAY, timezone('UTC', checked_at)::DATE, DATE '2000-01-02'
        ) AS week_start,
        first_value(at_hand) OVER (
            PARTITION BY user_id, week_start ORDER BY checked_at DESC, check_id DESC
        ) AS stock
    FROM checked_documents
)
SELECT user_id, week_start, ingredient, count(DISTINCT id) AS recipes
FROM (SELECT *, unnest(need) AS ingredient FROM stocked)
WHERE ingredient <> '' AND ingredient NOT IN stock
GROUP BY ALL
