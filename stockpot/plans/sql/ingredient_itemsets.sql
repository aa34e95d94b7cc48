-- uses: recipe_uses
WITH RECURSIVE total AS (SELECT count(DISTINCT id) AS n FROM recipe_uses),
holders(id, names) AS (
    SELECT DISTINCT id, []::VARCHAR[] FROM recipe_uses
    UNION ALL
    SELECT id, list_append(holders.names, name) AS longer
    FROM holders JOIN recipe_uses USING (id)
    WHERE len(holders.names) < 4 AND name > coalesce(holders.names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(5, (FROM total) / 1000)
)
SELECT names, len(names) AS size, count(*) AS recipes, count(*) / (FROM total) AS support
FROM holders
WHERE len(names) > 0
GROUP BY names
