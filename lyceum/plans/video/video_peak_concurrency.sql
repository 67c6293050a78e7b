WITH playing AS (
    SELECT mid, ts - 1000 * played AS since, ts AS until
    FROM $reports
    WHERE mid IS NOT NULL AND event_time IS NOT NULL AND played > 0 AND length(play_sec) <= 5
),
hourly AS (
    SELECT *, 3600000 * unnest(range(floor(since / 3600000)::BIGINT, ceil(until / 3600000)::BIGINT)) AS hour_start
    FROM playing
),
edges AS (
    SELECT hour_start, mid, greatest(since, hour_start) AS moment, 1 AS step FROM hourly
    UNION ALL
    SELECT hour_start, mid, least(until, hour_start + 3600000), -1 FROM hourly
),
open_reports AS (
    SELECT hour_start, moment, sum(sum(step)) OVER (PARTITION BY hour_start, mid ORDER BY moment) AS open_now,
           open_now - sum(step) AS open_before
    FROM edges
    GROUP BY hour_start, mid, moment
),
levels AS (
    SELECT hour_start, moment, sum(sum(sign(open_now) - sign(open_before))) OVER clock AS devices,
           lead(moment) OVER clock - moment AS lasts
    FROM open_reports
    GROUP BY hour_start, moment
    WINDOW clock AS (PARTITION BY hour_start ORDER BY moment)
)
SELECT hour_start, max(devices)::BIGINT AS peak_devices, first(moment ORDER BY devices DESC, moment) AS peak_ts,
       sum(devices * lasts)::BIGINT AS device_ms
FROM levels
GROUP BY ALL
