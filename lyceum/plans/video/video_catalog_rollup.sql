SELECT date_trunc('week', event_date)::DATE AS week_start, grain,
       CASE grain WHEN 'chapter' THEN chapter_id WHEN 'course' THEN course_id WHEN 'subject' THEN subject_id
       END AS member_id,
       sum(played)::BIGINT AS watch_sec, count(DISTINCT mid) AS viewers, watch_sec / viewers AS sec_per_viewer
FROM (SELECT *, unnest(['chapter', 'course', 'subject', 'site']) AS grain FROM $reports)
LEFT JOIN dim_course_info ON id = course_id
WHERE COLUMNS(['mid', 'event_date', 'played']) IS NOT NULL
GROUP BY week_start, grain, member_id
