WITH activity AS (
    SELECT uid AS user_id, course_id, event_date, chapter_id FROM $reports WHERE played > 20
    UNION ALL BY NAME
    SELECT user_id, course_id, event_date, paper_id FROM $exams
),
counted AS (
    SELECT user_id, course_id,
           count(DISTINCT chapter_id) AS chapters_watched,
           (SELECT count(*) FROM dim_chapter_info WHERE course_id = activity.course_id) AS chapters_total,
           count(DISTINCT paper_id) AS papers_taken,
           (SELECT count(*) FROM dim_test_paper WHERE course_id = activity.course_id) AS papers_total,
           max(event_date) AS last_date
    FROM activity
    WHERE COLUMNS(['user_id', 'course_id', 'event_date']) IS NOT NULL
    GROUP BY user_id, course_id
)
SELECT * EXCLUDE (last_date), (chapters_watched + papers_taken) / (chapters_total + papers_total) AS progress, last_date
FROM counted
