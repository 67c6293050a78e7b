SELECT source_table, event_time::DATE AS event_date,
       count(*) AS line_count,
       count(*) FILTER (lag_sec > 3) AS behind_count,
       max(lag_sec) AS max_lag_sec,
       list_sort(list(floor(epoch(arrived_at))::BIGINT - ts))[(99 * count(*) + 99) // 100] AS p99_delay_sec
FROM (SELECT *, max(ts) OVER (ORDER BY seq) - ts AS lag_sec FROM $changes WHERE event_time IS NOT NULL)
GROUP BY ALL
