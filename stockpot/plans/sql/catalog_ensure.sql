SELECT 'before_load' AS moment, true AS created, 0::BIGINT AS total_docs
UNION ALL
SELECT 'after_load', false, count(*) FROM recipe_docs
