WITH verdicts AS (
    SELECT 'paper_scores' AS job,
           CASE WHEN paper_id IS NULL THEN 'no_paper'
                WHEN event_date IS NULL THEN 'bad_ts'
                WHEN points IS NULL THEN 'bad_score'
           END AS reason
    FROM $exams
    UNION ALL
    SELECT 'question_stats',
           CASE WHEN question_id IS NULL THEN 'no_question'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN event_time IS NULL THEN 'bad_ts'
           END
    FROM $answers
    UNION ALL
    SELECT 'course_exams',
           CASE WHEN course_id IS NULL THEN 'no_course'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN event_date IS NULL THEN 'bad_ts'
                WHEN points IS NULL THEN 'bad_score'
                WHEN duration IS NULL THEN 'bad_duration'
           END
    FROM $exams
    UNION ALL
    SELECT 'chapter_viewing',
           CASE WHEN chapter_id IS NULL THEN 'no_chapter'
                WHEN mid IS NULL THEN 'no_mid'
                WHEN event_date IS NULL THEN 'bad_ts'
                WHEN signed_played IS NULL THEN 'bad_play_sec'
           END
    FROM $reports
)
SELECT job, reason, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY job) AS share
FROM verdicts
GROUP BY job, reason
QUALIFY reason IS NOT NULL
