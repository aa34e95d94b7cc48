SELECT
    request_id,
    r.user_id,
    check_id,
    (epoch_us(checked_at) - epoch_us(requested_at)) / 1e6 AS delay_seconds
FROM search_requests AS r
LEFT JOIN pantry_checks AS c
    ON c.user_id = r.user_id
        AND checked_at BETWEEN requested_at AND requested_at + INTERVAL 1800 SECOND
