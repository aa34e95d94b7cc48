-- uses: fetches, fetch_publish
SELECT
    week_start,
    count(DISTINCT fetch_id) AS fetches,
    count(DISTINCT fetch_id) FILTER (NOT succeeded) AS fallback_fetches,
    count(payload) AS published,
    count(id) AS lake_rows,
    count(id) AS catalog_rows,
    count(DISTINCT id) AS distinct_ids,
    count(id) FILTER (
        json_type(payload, '$.ingredients') IS DISTINCT FROM 'ARRAY'
    ) AS null_ingredients
FROM fetches LEFT JOIN fetch_publish USING (fetch_id)
GROUP BY week_start
