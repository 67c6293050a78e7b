SELECT event_date, paper_id,
       count(*) FILTER (banding_points < 75) AS cheer_up,
       count(*) FILTER (banding_points >= 75 AND banding_points < 95) AS better_up,
       count(*) FILTER (banding_points >= 95) AS super_up,
       count(*) FILTER (is_late) AS late_count,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'unchanged' END AS repair
FROM (SELECT *, event_date < max(event_date) OVER (ORDER BY seq) AS is_late FROM $exams)
WHERE paper_id IS NOT NULL AND event_date IS NOT NULL AND banding_points >= 0
GROUP BY ALL
