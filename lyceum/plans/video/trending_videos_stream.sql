WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM $reports
    WHERE COLUMNS(['mid', 'video_id', 'event_time', 'played']) IS NOT NULL
)
SELECT opens::VARCHAR AS stt, (opens + INTERVAL 1 HOUR)::VARCHAR AS edt,
       (row_number() OVER (PARTITION BY opens ORDER BY viewers DESC, watch_sec DESC, video_id))::INT AS place,
       video_id, viewers, watch_sec
FROM (
    SELECT opens, video_id, count(DISTINCT mid) AS viewers, sum(played)::BIGINT AS watch_sec FROM windowed GROUP BY ALL
)
QUALIFY place <= 5
