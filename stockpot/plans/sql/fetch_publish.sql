-- uses: fetches, fetched_records
SELECT fetch_id, pos, false AS from_default, id, record::VARCHAR AS payload FROM fetched_records
UNION ALL
SELECT fetch_id, slot, true, id, to_json(struct_pack(id, title, ingredients, instructions))::VARCHAR
FROM fetches JOIN default_recipes ON NOT succeeded
