SELECT seq, mid, is_new AS is_new_sent,
       if(is_new = '1' AND remembered IS DISTINCT FROM event_date, '0', is_new) AS is_new
FROM (
    SELECT *,
           last_value(CASE is_new WHEN '1' THEN event_date WHEN '0' THEN event_date - 1 END IGNORE NULLS) OVER (
               PARTITION BY mid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS remembered
    FROM $dated_events
)
