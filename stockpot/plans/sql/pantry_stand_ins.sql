-- uses: texts, checked_documents
WITH last_reports AS (
    SELECT needed.name AS ingredient, used.name AS stand_in, accepted
    FROM cook_swaps
    JOIN texts needed ON needed.text = cook_swaps.ingredient
    JOIN texts used ON used.text = cook_swaps.stand_in
    WHERE accepted IS NOT NULL AND needed.name <> '' AND used.name NOT IN ('', needed.name)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, needed.name, used.name ORDER BY tried_at DESC, swap_id DESC
    ) = 1
),
approved AS (
    SELECT ingredient, stand_in, count(*) FILTER (accepted) AS accepts, count(*) AS votes
    FROM last_reports GROUP BY ALL HAVING 2 * accepts > votes
)
SELECT check_id, ingredient, stand_in, accepts, votes
FROM (SELECT *, unnest(missing) AS ingredient FROM checked_documents)
JOIN approved USING (ingredient)
WHERE stand_in IN at_hand AND stand_in NOT IN need
QUALIFY row_number() OVER (
    PARTITION BY check_id, ingredient ORDER BY accepts DESC, votes, stand_in
) = 1
