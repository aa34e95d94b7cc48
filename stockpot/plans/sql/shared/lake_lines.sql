-- Every line of every lake file; id is null unless it holds a recipe.
-- uses: json_recipes
SELECT *
FROM (
    SELECT
        object_name,
        regexp_replace(
            regexp_replace(object_name, '^recipes_batch_', ''), '\.json$', ''
        ) AS batch_id,
        time_bucket(
            INTERVAL 7 DAY, timezone('UTC', written_at)::DATE, DATE '2000-01-02'
        ) AS week_start,
        unnest(string_split(body, chr(10))) AS text
    FROM lake_objects
)
JOIN json_recipes USING (text)
