-- The distinct messages of the recipes topic, valid or not.
-- uses: decoded_values, json_recipes
SELECT
    concat_ws(':', topic, msg_partition, msg_offset) AS doc_key,
    octet_length(msg_value) AS value_bytes,
    timezone('UTC', msg_ts)::DATE AS msg_day,
    msg_day - dayofweek(msg_day)::INTEGER AS week_start,
    *
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'recipes')
LEFT JOIN decoded_values USING (msg_value)
LEFT JOIN json_recipes USING (text)
