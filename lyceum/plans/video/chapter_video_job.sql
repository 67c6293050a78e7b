WITH marked AS (
    SELECT *,
           signed_played > 20 OR (
               max(signed_played) OVER device > 20
               AND lag(video_id) OVER device <> video_id AND lag(signed_played) OVER device <= 20
           ) AS is_play
    FROM $reports
    WHERE COLUMNS(['chapter_id', 'mid', 'event_date', 'signed_played']) IS NOT NULL
    WINDOW device AS (PARTITION BY mid ORDER BY seq)
)
SELECT event_date || ' 00:00:00' AS stt, (event_date + 1) || ' 00:00:00' AS edt, chapter_id, chapter_name,
       count(*) FILTER (is_play) AS number_playback, sum(signed_played)::BIGINT AS duration_playback,
       count(DISTINCT mid) AS views, duration_playback / views AS duration_capita
FROM marked LEFT JOIN dim_chapter_info ON id = chapter_id
GROUP BY event_date, chapter_id, chapter_name
