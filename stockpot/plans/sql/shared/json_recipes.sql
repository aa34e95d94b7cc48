-- Every message value and lake line with the recipe in it; id is null unless it is valid.
-- uses: decoded_values
WITH sources AS (
    SELECT text FROM decoded_values
    UNION SELECT unnest(string_split(body, chr(10))) FROM lake_objects
),
double_quoted AS (
    SELECT
        text,
        CASE WHEN json_valid(text) THEN text ELSE array_to_string(list_transform(
            regexp_extract_all(text, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|.'),
            lambda piece: CASE WHEN piece LIKE '''%''' THEN
                '"' || replace(replace(piece[2:-2], '\''', ''''), '"', '\"') || '"' ELSE piece END
        ), '') END AS quoted
    FROM sources
),
leading_objects AS (
    SELECT
        text,
        string_split(quoted, '}') AS pieces,
        list_filter(
            list_transform(
                range(1, len(pieces)), lambda n: array_to_string(pieces[:n], '}') || '}'
            ),
            lambda start: json_valid(start)
        )[1]::JSON AS object
    FROM double_quoted
)
SELECT
    text,
    object,
    CASE WHEN json_type(object, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(object ->> '$.id' AS INTEGER) END AS id,
    object ->> '$.title' AS title,
    CASE WHEN json_type(object, '$.ingredients') = 'ARRAY'
        THEN object ->> '$.ingredients[*]' END AS ingredients,
    object ->> '$.instructions' AS instructions
FROM leading_objects
