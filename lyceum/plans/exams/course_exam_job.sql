WITH last_exams AS (
    SELECT * FROM $exams
    WHERE COLUMNS(['course_id', 'user_id', 'event_date', 'points', 'duration']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_date, course_id, user_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT event_date || ' 00:00:00' AS stt, (event_date + 1) || ' 00:00:00' AS edt, course_id, course_name,
       count(*) AS number_exam, avg(points) AS average_score, avg(duration) AS average_duration
FROM last_exams LEFT JOIN dim_course_info ON id = course_id
GROUP BY ALL
