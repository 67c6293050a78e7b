SELECT event_date, line ->> '$.common.channel' AS channel,
       count(*) AS page_views,
       count(DISTINCT mid) AS visitors,
       count(DISTINCT mid) FILTER (first_claim = '1' AND event_date = first_day) AS new_visitors,
       count(*) FILTER ((page ->> 'last_page_id') IS NULL) AS entries,
       sum(if(regexp_full_match(page ->> 'during_time', '[0-9]{1,9}'), page ->> 'during_time', '0')::INT)::BIGINT
           AS stay_ms
FROM $dated_events
WHERE page IS NOT NULL
GROUP BY ALL
