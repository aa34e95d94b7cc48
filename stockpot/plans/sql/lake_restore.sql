-- uses: lake_lines
SELECT batch_id, id, title, ingredients, instructions FROM lake_lines WHERE id IS NOT NULL
