SELECT
    'recipes' AS topic,
    false AS has_key,
    to_json(struct_pack(id, title, ingredients, instructions))::VARCHAR AS payload,
    4::BIGINT AS n_keys,
    id, title, ingredients, instructions
FROM recipe_docs
