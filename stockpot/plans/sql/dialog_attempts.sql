-- uses: dialog_steps
SELECT
    dialog AS start_event_id,
    user_id,
    min(ts) AS started_at,
    count(*) FILTER (kind = 'text') AS answers,
    count(*) FILTER (kind NOT IN ('text', 'cancel')) - 1 AS ignored,
    CASE WHEN answers = 4 THEN 'completed' WHEN bool_or(kind = 'cancel') THEN 'cancelled'
        ELSE 'open' END
        AS outcome,
    CASE WHEN outcome <> 'open' THEN max(ts) END AS ended_at
FROM dialog_steps
WHERE NOT expires
GROUP BY dialog, user_id
