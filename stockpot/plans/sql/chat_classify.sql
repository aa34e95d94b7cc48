SELECT DISTINCT
    event_id,
    CASE
        WHEN text IS NULL THEN 'non_text'
        WHEN name IN ('start', 'cancel') THEN name
        WHEN name <> '' THEN 'command'
        ELSE 'text'
    END AS kind,
    nullif(name, '') AS command
FROM (SELECT *, lower(regexp_extract(text, '^/(\w+)', 1)) AS name FROM chat_messages)
