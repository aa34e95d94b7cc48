-- Every two recipes that share a name.
-- uses: recipe_uses
SELECT a.id, b.id AS other_id, a.size, b.size AS other_size, count(*) AS shared
FROM recipe_uses AS a JOIN recipe_uses AS b ON a.name = b.name AND a.id <> b.id
GROUP BY ALL
