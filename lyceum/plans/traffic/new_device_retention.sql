WITH members AS (
    SELECT *, count(DISTINCT mid) OVER (PARTITION BY first_day) AS cohort_size
    FROM $dated_events
    WHERE first_claim = '1'
)
SELECT first_day AS cohort_date, (event_date - first_day)::INT AS day_offset, cohort_size,
       count(DISTINCT mid) AS retained, retained / cohort_size AS retention
FROM members
WHERE event_date >= first_day
GROUP BY cohort_date, day_offset, cohort_size
