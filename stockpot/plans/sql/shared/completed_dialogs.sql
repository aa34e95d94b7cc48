-- uses: dialog_steps
SELECT
    expires,
    max(event_id) FILTER (met = 4) AS request_id,
    user_id,
    max(ts) AS requested_at,
    max(text) FILTER (met = 1) AS groceries,
    max(text) FILTER (met = 2) AS meal_type,
    max(text) FILTER (met = 3) AS prep_time,
    max(text) FILTER (met = 4) AS diet
FROM dialog_steps
WHERE kind = 'text'
GROUP BY expires, user_id, dialog
HAVING count(*) = 4
