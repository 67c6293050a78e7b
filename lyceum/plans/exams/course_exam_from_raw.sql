WITH changes AS (SELECT * FROM $changes WHERE is_upsert),
latest AS (SELECT * FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY source_table, id)),
papers AS (
    SELECT id AS paper_id, if(data IS NULL, course_id, data ->> 'course_id') AS course_id
    FROM dim_test_paper FULL JOIN (SELECT * FROM latest WHERE source_table = 'test_paper') USING (id)
),
courses AS (
    SELECT id AS course_id, if(data IS NULL, course_name, data ->> 'course_name') AS course_name
    FROM dim_course_info FULL JOIN (SELECT * FROM latest WHERE source_table = 'course_info') USING (id)
),
last_exams AS (
    SELECT event_time::DATE AS event_date, course_id, data ->> 'user_id' AS user_id,
           data ->> 'score' AS score, data ->> 'duration_sec' AS duration
    FROM changes JOIN papers ON paper_id = (data ->> 'paper_id')
    WHERE source_table = 'test_exam' AND change_type = 'insert'
      AND event_date IS NOT NULL AND course_id IS NOT NULL AND user_id IS NOT NULL
      AND regexp_full_match(score, ' *-?[0-9]+(\.[0-9]+)? *') AND regexp_full_match(duration, ' *-?[0-9]+(\.[0-9]+)? *')
    QUALIFY row_number() OVER (PARTITION BY event_date, course_id, user_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT event_date, course_id, course_name,
       count(*) AS number_exam, avg(score::DOUBLE) AS average_score, avg(duration::DOUBLE) AS average_duration
FROM last_exams LEFT JOIN courses USING (course_id)
GROUP BY ALL
