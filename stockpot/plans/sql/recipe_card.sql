SELECT doc_key, concat(
    coalesce(title, 'None'),
    chr(10), 'Ingredients: ',
    CASE WHEN ingredients IS NULL THEN 'None' ELSE concat('[', array_to_string(
        list_transform(ingredients, lambda item: coalesce('''' || item || '''', 'None')), ', '
    ), ']') END,
    chr(10), 'Instructions: ', coalesce(instructions, 'None')
) AS card
FROM recipe_docs
