-- The log events that fall on a calendar day, with what their device's first claim to be new or not implies.
WITH events AS (SELECT * FROM $log_events WHERE event_date IS NOT NULL),
first_claims AS (
    SELECT mid, is_new AS first_claim, event_date - (is_new = '0')::INT AS first_day
    FROM events
    WHERE is_new IN ('0', '1')
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY seq) = 1
)
SELECT * FROM events LEFT JOIN first_claims USING (mid)
