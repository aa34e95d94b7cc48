SELECT * FROM recipe_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY indexed_at DESC, doc_key DESC) = 1
