SELECT mid, first_day, max(event_date) AS last_day, count(*) AS line_count,
       count(*) FILTER (is_new = '1' AND event_date <> first_day) AS false_new_count
FROM $dated_events
GROUP BY ALL
