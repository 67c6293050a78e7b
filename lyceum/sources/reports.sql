-- Every row of the video feed with its parsed values, which are null where the text is unusable, and its links.
SELECT feed.*, video.chapter_id, chapter.course_id,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts) END AS event_time,
       event_time::DATE AS event_date,
       CASE WHEN regexp_full_match(play_sec, '[0-9]{1,9}') THEN play_sec::BIGINT END AS played,
       CASE WHEN regexp_full_match(play_sec, '-?[0-9]{1,9}') THEN play_sec::BIGINT END AS signed_played,
       CASE WHEN regexp_full_match(position_sec, '[0-9]{1,9}') THEN position_sec::BIGINT END AS reached,
       CASE WHEN regexp_full_match(video.during_sec, '[0-9]{1,9}') THEN video.during_sec::BIGINT END AS video_length
FROM video_feed AS feed
LEFT JOIN dim_video_info AS video ON video.id = feed.video_id
LEFT JOIN dim_chapter_info AS chapter ON chapter.id = video.chapter_id
