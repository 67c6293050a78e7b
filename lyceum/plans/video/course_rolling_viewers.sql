WITH viewing AS (
    SELECT DISTINCT course_id, event_date, mid
    FROM $reports
    WHERE COLUMNS(['course_id', 'event_date', 'mid']) IS NOT NULL
)
SELECT today.course_id, today.event_date,
       count(DISTINCT mid) FILTER (past.event_date = today.event_date) AS viewers_1d,
       count(DISTINCT mid) FILTER (past.event_date >= today.event_date - 6) AS viewers_7d,
       count(DISTINCT mid) AS viewers_to_date,
       viewers_to_date - count(DISTINCT mid) FILTER (past.event_date < today.event_date) AS first_time_viewers
FROM (SELECT DISTINCT course_id, event_date FROM viewing) AS today
JOIN viewing AS past ON past.course_id = today.course_id AND past.event_date <= today.event_date
GROUP BY today.course_id, today.event_date
