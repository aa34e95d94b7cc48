-- uses: chat_classify
WITH paused AS (
    SELECT
        *,
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND AS after_pause
    FROM (SELECT DISTINCT * FROM chat_messages WHERE user_id IS NOT NULL)
    JOIN chat_classify USING (event_id)
)
SELECT
    user_id,
    min(ts) AS session_start,
    max(ts) AS session_end,
    count(*) AS messages,
    count(*) FILTER (kind = 'start') AS starts
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM paused
)
GROUP BY user_id, visit
