-- Every message value as text, with U+FFFD for each byte that starts no UTF-8 character.
SELECT
    msg_value,
    try(decode(msg_value)) IS NOT NULL AS valid_utf8,
    CASE WHEN valid_utf8 THEN try(decode(msg_value)) ELSE array_to_string(list_transform(
        regexp_extract_all(hex(msg_value), '[CD].[89AB].|E.(?:[89AB].){2}|F.(?:[89AB].){3}|..'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))
    ), '') END AS text
FROM (SELECT DISTINCT msg_value FROM topic_messages WHERE msg_value IS NOT NULL)
