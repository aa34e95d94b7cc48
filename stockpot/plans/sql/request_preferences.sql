-- uses: texts
WITH classified AS (
    SELECT
        user_id,
        CASE WHEN m.name IN ('breakfast', 'lunch', 'dinner', 'snack') THEN m.name
            ELSE 'other' END AS a,
        try_cast(regexp_extract(p.name, '^[0-9]{1,4}$') AS INTEGER) AS minutes,
        CASE
            WHEN minutes <= 15 THEN 'up_to_15'
            WHEN minutes <= 30 THEN 'up_to_30'
            WHEN minutes <= 60 THEN 'up_to_60'
            WHEN minutes > 60 THEN 'over_60'
            ELSE 'other'
        END AS b,
        CASE
            WHEN d.name = 'none' THEN d.name
            WHEN d.name <> 'all'
                AND d.name IN (SELECT name FROM diet_rules JOIN texts ON text = diet) THEN d.name
            ELSE 'other'
        END AS c
    FROM search_requests AS r
    LEFT JOIN texts AS m ON m.text = r.meal_type
    LEFT JOIN texts AS p ON p.text = r.prep_time
    LEFT JOIN texts AS d ON d.text = r.diet
)
SELECT
    coalesce(a, 'all') AS meal,
    coalesce(b, 'all') AS time_band,
    coalesce(c, 'all') AS diet_kind,
    count(*) AS requests,
    count(DISTINCT user_id) AS users
FROM classified
GROUP BY CUBE (a, b, c)
HAVING requests > 0
