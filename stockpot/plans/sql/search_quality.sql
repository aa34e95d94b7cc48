-- uses: check_terms, impacts
WITH ranked AS (
    SELECT
        check_id, id AS hit,
        row_number() OVER (
            PARTITION BY check_id ORDER BY round(sum(qtf * impact), 6) DESC, id, impacts.doc_key
        ) AS rank
    FROM check_terms JOIN impacts USING (term)
    WHERE field = 'ingredients'
    GROUP BY check_id, impacts.doc_key, id
    QUALIFY rank <= 10
),
outcomes AS (
    SELECT check_id, checked_at, count(rank) AS hits, min(rank) FILTER (hit = id) AS place
    FROM pantry_checks JOIN recipe_docs USING (doc_key) LEFT JOIN ranked USING (check_id)
    GROUP BY ALL
)
SELECT
    time_bucket(INTERVAL 7 DAY, timezone('UTC', checked_at)::DATE, DATE '2000-01-02') AS week_start,
    count(*) AS checks,
    count(*) FILTER (hits = 0) AS no_hit,
    count(*) FILTER (place = 1) AS found_first,
    count(place) AS found_in_ten,
    avg(coalesce(1 / place, 0)) AS mrr
FROM outcomes
GROUP BY ALL
