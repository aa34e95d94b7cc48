SELECT batch_id, count(*) AS recipes, max(indexed_at) AS indexed_at
FROM recipe_docs
GROUP BY batch_id
