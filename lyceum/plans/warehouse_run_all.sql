WITH changes AS (SELECT * FROM $changes WHERE is_upsert),
events AS (SELECT * FROM $dated_events),
rules AS (SELECT * FROM $routing_rules WHERE sink_type = 'dim' AND sink_table IS NOT NULL),
-- `link` is a paper's course or a video's chapter.
dimensions AS (
    SELECT * FROM (
        SELECT sink_table, data ->> sink_pk AS row_key, seq,
               CASE WHEN sink_table = 'dim_test_paper' AND 'course_id' IN sink_columns THEN data ->> 'course_id'
                    WHEN sink_table = 'dim_video_info' AND 'chapter_id' IN sink_columns THEN data ->> 'chapter_id'
               END AS link
        FROM changes JOIN rules USING (source_table)
        UNION ALL SELECT 'dim_user_info', id, NULL, NULL FROM dim_user_info
        UNION ALL SELECT 'dim_course_info', id, NULL, NULL FROM dim_course_info
        UNION ALL SELECT 'dim_chapter_info', id, NULL, NULL FROM dim_chapter_info
        UNION ALL SELECT 'dim_video_info', id, NULL, chapter_id FROM dim_video_info
        UNION ALL SELECT 'dim_test_paper', id, NULL, course_id FROM dim_test_paper
    )
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY seq DESC NULLS LAST) = 1
),
facts AS (
    SELECT source_table, event_time::DATE AS event_date, data ->> 'paper_id' AS paper_id, data ->> 'user_id' AS user_id,
           data ->> 'question_id' AS question_id,
           CASE WHEN regexp_full_match(data ->> 'score', ' *-?[0-9]+(\.[0-9]+)? *')
                THEN (data ->> 'score')::FLOAT
           END AS points,
           regexp_full_match(data ->> 'duration_sec', ' *-?[0-9]+(\.[0-9]+)? *') AS has_duration
    FROM changes
    WHERE change_type = 'insert'
)
SELECT 'dim' AS layer, sink_table AS output_name, count(row_key) AS row_count
FROM (SELECT DISTINCT sink_table FROM rules) LEFT JOIN dimensions USING (sink_table)
GROUP BY ALL
UNION ALL SELECT 'dwd', 'exam_paper', count(*) FROM facts WHERE source_table = 'test_exam'
UNION ALL SELECT 'dwd', 'exam_question', count(*) FROM facts WHERE source_table = 'test_exam_question'
UNION ALL SELECT 'dwd', 'start', count(start) FROM events
UNION ALL SELECT 'dwd', 'page', count(page) FROM events
UNION ALL SELECT 'dwd', 'video', count(video) FROM events
UNION ALL SELECT 'dwd', 'err', count(err) FROM events
UNION ALL SELECT 'dwd', 'display', count(*) FROM events, unnest(displays) AS _(part) WHERE json_type(part) = 'OBJECT'
UNION ALL SELECT 'dwd', 'action', count(*) FROM events, unnest(actions) AS _(part) WHERE json_type(part) = 'OBJECT'
UNION ALL
SELECT 'dws', 'dws_exam_paper_score_window', count(DISTINCT (event_date, paper_id))
FROM facts
WHERE source_table = 'test_exam' AND event_date IS NOT NULL AND paper_id IS NOT NULL AND points >= 0
UNION ALL
SELECT 'dws', 'dws_exam_question_window', count(DISTINCT (event_date, question_id))
FROM facts
WHERE source_table = 'test_exam_question' AND COLUMNS(['event_date', 'question_id', 'user_id']) IS NOT NULL
UNION ALL
SELECT 'dws', 'dws_exam_course_window', count(DISTINCT (event_date, link))
FROM facts JOIN dimensions ON sink_table = 'dim_test_paper' AND row_key = paper_id
WHERE source_table = 'test_exam' AND has_duration AND COLUMNS(['event_date', 'link', 'user_id', 'points']) IS NOT NULL
UNION ALL
SELECT 'dws', 'dws_video_display_window', count(DISTINCT (event_date, link))
FROM events JOIN dimensions ON sink_table = 'dim_video_info' AND row_key = (video ->> 'video_id')
WHERE link IS NOT NULL AND regexp_full_match(video ->> 'play_sec', '-?[0-9]{1,9}')
