SELECT count(*) AS total_docs FROM recipe_docs
