WITH events AS (
    SELECT *, line ->> '$.common.app_version' AS app_version, err ->> 'code' AS code,
           count(*) OVER (PARTITION BY event_date, app_version, code) AS code_count,
           CASE WHEN regexp_full_match(start ->> 'loading_time', '[0-9]{1,9}')
                THEN (start ->> 'loading_time')::BIGINT
           END AS loading_ms
    FROM $dated_events
)
SELECT event_date, app_version, count(*) AS line_count, count(start) AS starts, count(err) AS errors,
       errors / line_count AS error_rate,
       count(DISTINCT mid) FILTER (err IS NOT NULL) AS error_devices,
       first(code ORDER BY code_count DESC, code) FILTER (code IS NOT NULL) AS top_error_code,
       list_sort(list(loading_ms))[(95 * count(loading_ms) + 99) // 100] AS p95_loading_ms
FROM events
GROUP BY event_date, app_version
