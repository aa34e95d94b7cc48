SELECT
    time_bucket(INTERVAL 7 DAY, timezone('UTC', indexed_at)::DATE, DATE '2000-01-02')::VARCHAR
        AS batch_id,
    id, title, ingredients, instructions
FROM recipe_docs
