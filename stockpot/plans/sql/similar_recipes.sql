-- uses: recipe_overlaps
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id) AS rank,
    other_id, shared, similarity
FROM (SELECT *, shared / (size + other_size - shared) AS similarity FROM recipe_overlaps)
WHERE similarity >= 0.5
QUALIFY rank <= 5
