SELECT event_date, hour_no::INT AS hour_no,
       count(DISTINCT mid) AS viewers_so_far, sum(played)::BIGINT AS watch_sec_so_far
FROM (SELECT *, unnest(range(hour(event_time), 24)) AS hour_no FROM $reports)
WHERE mid IS NOT NULL AND played IS NOT NULL
GROUP BY ALL
