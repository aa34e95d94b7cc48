-- uses: recipe_sets
SELECT id, len(names) AS size, unnest(names) AS name FROM recipe_sets
