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
SELECT event_date || ' 00:00:00' AS stt, (event_date + 1) || ' 00:00:00' AS edt, chapter_id,
       CASE WHEN id IS NOT NULL THEN coalesce(chapter.chapter_name, 'null') END AS chapter_name,
       reports, if(starts_with_play, doubled, 0) AS number_playback, duration_playback, doubled AS views,
       duration_playback / nullif(doubled, 0) AS duration_capita
FROM (
    SELECT event_date, chapter_id, count(*) AS reports, sum(signed_played)::BIGINT AS duration_playback,
           arg_min(is_play IS TRUE, seq) AS starts_with_play,
           CASE WHEN reports < 64 THEN 2 ** (reports - 1)
                WHEN reports = 64 THEN -(2 ** 63)
                ELSE 0
           END::BIGINT AS doubled
    FROM marked
    GROUP BY event_date, chapter_id
) LEFT JOIN dim_chapter_info AS chapter ON id = chapter_id
