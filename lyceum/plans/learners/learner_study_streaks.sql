WITH study AS (
    SELECT *, event_date - lag(event_date) OVER calendar > 7 AS is_comeback,
           event_date - (row_number() OVER calendar)::INT AS run
    FROM (SELECT uid AS user_id, event_date FROM $reports UNION SELECT user_id, event_date FROM $exams)
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
    WINDOW calendar AS (PARTITION BY user_id ORDER BY event_date)
)
SELECT user_id, count(*) AS study_days, max(event_date) AS last_date, max(run_length) AS longest_streak,
       first(event_date ORDER BY run_length DESC, event_date) AS streak_start,
       count(*) FILTER (is_comeback) AS comebacks
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, run) AS run_length FROM study)
GROUP BY ALL
