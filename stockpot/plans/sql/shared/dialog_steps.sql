-- Each message with the question it met (0 if idle) and its dialog, with and without a timeout.
-- uses: chat_classify
WITH RECURSIVE turns AS (
    SELECT
        *,
        row_number() OVER per_user AS turn,
        coalesce(ts > lag(ts) OVER per_user + INTERVAL 1800 SECOND, false) AS after_silence
    FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL)
    JOIN chat_classify USING (event_id)
    WINDOW per_user AS (PARTITION BY user_id ORDER BY ts, event_id)
),
walk(expires, user_id, turn, met, stage, dialog) AS (
    SELECT unnest([false, true]), user_id, 0::BIGINT, 0, 0, NULL::BIGINT FROM turns WHERE turn = 1
    UNION ALL
    SELECT
        expires, t.user_id, t.turn,
        CASE WHEN expires AND after_silence THEN 0 ELSE stage END AS asked,
        CASE
            WHEN asked = 0 THEN (kind = 'start')::INTEGER
            WHEN kind = 'cancel' THEN 0
            WHEN kind = 'text' THEN (asked + 1) % 5
            ELSE asked
        END,
        CASE WHEN asked > 0 THEN dialog WHEN kind = 'start' THEN event_id END
    FROM walk JOIN turns AS t ON t.user_id = walk.user_id AND t.turn = walk.turn + 1
)
SELECT * FROM turns JOIN walk USING (user_id, turn) WHERE dialog IS NOT NULL
