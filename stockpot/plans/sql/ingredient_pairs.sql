-- uses: recipe_uses
WITH counted AS (SELECT id, name, count(*) OVER (PARTITION BY name) AS recipes FROM recipe_uses)
SELECT
    a.name AS name_a,
    b.name AS name_b,
    count(*) AS together,
    a.recipes AS recipes_a,
    b.recipes AS recipes_b,
    count(*) * (SELECT count(DISTINCT id) FROM recipe_uses) / (a.recipes * b.recipes) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.name < b.name
GROUP BY a.name, b.name, a.recipes, b.recipes
HAVING together >= 3
