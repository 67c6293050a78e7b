WITH claims AS (
    SELECT *, lag(event_date - (is_new = '0')::INT) OVER (PARTITION BY mid ORDER BY seq) AS remembered
    FROM $dated_events
    WHERE is_new IN ('0', '1')
),
exams AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY course_id, user_id) AS is_first
    FROM $exams
    WHERE COLUMNS(['course_id', 'user_id', 'event_date', 'points', 'duration']) IS NOT NULL
),
figures AS (
    SELECT event_date, 'new_visitors' AS figure,
           count(DISTINCT mid) FILTER (event_date = first_day AND first_claim = '1') AS regular,
           count(DISTINCT mid) FILTER (event_date = remembered) AS legacy
    FROM claims
    WHERE is_new = '1'
    GROUP BY event_date
    UNION ALL
    SELECT event_time::DATE, 'question_users', count(DISTINCT (question_id, user_id)), count(*)
    FROM $answers
    WHERE COLUMNS(['question_id', 'user_id', 'event_time']) IS NOT NULL
    GROUP BY event_time::DATE
    UNION ALL
    SELECT event_date, 'exam_takers', count(DISTINCT (course_id, user_id)), count(*) FILTER (is_first)
    FROM exams
    GROUP BY event_date
)
SELECT *, regular - legacy AS difference FROM figures WHERE regular + legacy > 0
