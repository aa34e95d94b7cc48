-- uses: recipe_uses, request_sets
SELECT
    name AS ingredient,
    count(id) AS recipes,
    count(user_id) AS requests,
    count(DISTINCT user_id) AS users,
    requests / nullif(recipes, 0) AS requests_per_recipe
FROM (
    SELECT id, name FROM recipe_uses
    UNION ALL BY NAME
    SELECT user_id, unnest(names) AS name FROM request_sets
)
GROUP BY name
