SELECT seq, exam_id, user_id, paper_id, score, paper_title, course_id, course_name, user_level, gender,
       CASE WHEN paper.id IS NULL THEN 'paper'
            WHEN course.id IS NULL THEN 'course'
            WHEN learner.id IS NULL THEN 'user'
       END AS first_missing
FROM exam_paper_feed
LEFT JOIN dim_test_paper AS paper ON paper.id = paper_id
LEFT JOIN dim_course_info AS course ON course.id = course_id
LEFT JOIN dim_user_info AS learner ON learner.id = user_id
