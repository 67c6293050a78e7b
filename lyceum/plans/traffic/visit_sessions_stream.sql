WITH events AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) >= 1800000, true) AS opens_visit
    FROM $dated_events
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS line_count,
       count(page) AS page_views, count(err) AS errors,
       sum(if(regexp_full_match(video ->> 'play_sec', '[0-9]{1,9}'), video ->> 'play_sec', '0')::INT)::BIGINT
           AS watch_sec
FROM (SELECT *, sum(opens_visit::INT) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM events)
GROUP BY mid, visit
