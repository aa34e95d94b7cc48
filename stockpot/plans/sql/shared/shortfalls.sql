-- Every request with every recipe that uses one of its groceries.
-- uses: request_sets, recipe_sets, recipe_uses
SELECT request_id, id, matched, list_filter(r.names, lambda name: name NOT IN q.names) AS missing
FROM (
    SELECT request_id, id, count(*) AS matched
    FROM (SELECT request_id, unnest(names) AS name FROM request_sets) JOIN recipe_uses USING (name)
    GROUP BY ALL
)
JOIN request_sets AS q USING (request_id)
JOIN recipe_sets AS r USING (id)
