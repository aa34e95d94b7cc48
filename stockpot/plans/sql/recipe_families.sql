-- uses: recipe_sets, recipe_overlaps
WITH RECURSIVE links AS (
    SELECT id, other_id
    FROM recipe_overlaps
    WHERE shared >= 3 AND greatest(size, other_size) - shared <= 1
),
reached(origin, id) AS (
    SELECT id, id FROM recipe_sets
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id)
)
SELECT origin AS id, min(id) AS family_id, count(*) AS family_size FROM reached GROUP BY origin
