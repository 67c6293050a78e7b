WITH activity AS (
    SELECT event_date, course_id, uid, played FROM $reports WHERE played IS NOT NULL
    UNION ALL BY NAME
    SELECT event_date, course_id, user_id, exam_id FROM $exams WHERE exam_id IS NOT NULL
)
SELECT event_date, course_id, course_name,
       sum(coalesce(played, 0))::BIGINT AS watch_sec, count(DISTINCT exam_id) AS exams,
       count(DISTINCT uid) AS viewers, count(DISTINCT user_id) AS exam_takers,
       count(DISTINCT coalesce(uid, user_id)) AS active_learners
FROM activity LEFT JOIN dim_course_info ON id = course_id
WHERE event_date IS NOT NULL AND course_id IS NOT NULL
GROUP BY ALL
