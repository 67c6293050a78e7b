WITH latest AS (SELECT * FROM $changes WHERE is_upsert QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id)),
videos AS (
    SELECT id AS video_id, if(data IS NULL, chapter_id, data ->> 'chapter_id') AS chapter_id
    FROM dim_video_info FULL JOIN (SELECT * FROM latest WHERE source_table = 'video_info') USING (id)
),
chapters AS (
    SELECT id AS chapter_id, if(data IS NULL, chapter_name, data ->> 'chapter_name') AS chapter_name
    FROM dim_chapter_info FULL JOIN (SELECT * FROM latest WHERE source_table = 'chapter_info') USING (id)
),
reports AS (
    SELECT seq, mid, event_date, video_id, chapter_id, (video ->> 'play_sec')::BIGINT AS played
    FROM $dated_events JOIN videos ON video_id = (video ->> 'video_id')
    WHERE chapter_id IS NOT NULL AND regexp_full_match(video ->> 'play_sec', '-?[0-9]{1,9}')
),
marked AS (
    SELECT *,
           played > 20 OR (
               max(played) OVER device > 20 AND lag(video_id) OVER device <> video_id AND lag(played) OVER device <= 20
           ) AS is_play
    FROM reports
    WINDOW device AS (PARTITION BY mid ORDER BY seq)
)
SELECT event_date, chapter_id, chapter_name, count(*) FILTER (is_play) AS number_playback,
       sum(played)::BIGINT AS duration_playback, count(DISTINCT mid) AS views,
       duration_playback / views AS duration_capita
FROM marked LEFT JOIN chapters USING (chapter_id)
GROUP BY event_date, chapter_id, chapter_name
