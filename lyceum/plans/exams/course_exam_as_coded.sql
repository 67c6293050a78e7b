WITH exams AS (
    SELECT *, lag(duration) OVER (PARTITION BY course_id, user_id ORDER BY seq) AS duration_before
    FROM $exams
    WHERE COLUMNS(['course_id', 'user_id', 'event_date', 'points', 'duration']) IS NOT NULL
)
SELECT event_date || ' 00:00:00' AS stt, (event_date + 1) || ' 00:00:00' AS edt, course_id, course_name,
       count(*) FILTER (duration_before IS NULL) AS number_exam,
       sum(points) AS total_score,
       sum(duration - coalesce(duration_before, 0)) AS total_duration,
       total_score / nullif(number_exam, 0) AS average_score,
       total_duration / nullif(number_exam, 0) AS average_duration
FROM exams LEFT JOIN dim_course_info ON id = course_id
GROUP BY event_date, course_id, course_name
