SELECT event_date, word, count(DISTINCT seq) AS searches, count(DISTINCT mid) AS devices
FROM $dated_events, unnest(regexp_extract_all(lower(page ->> 'item'), '[\p{L}\p{Nd}]+')) AS words(word)
WHERE (page ->> 'item_type') = 'keyword'
GROUP BY ALL
