-- uses: recipe_sets
WITH options AS (
    SELECT DISTINCT name, list_filter(names, lambda other: other <> name) AS base
    FROM (SELECT names, unnest(names) AS name FROM recipe_sets WHERE len(names) >= 4)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS bases, max(len(a.base)) AS largest_base
FROM options AS a JOIN options AS b ON a.base = b.base AND a.name < b.name
GROUP BY ALL
