SELECT event_date || ' 00:00:00' AS stt, (event_date + 1) || ' 00:00:00' AS edt, paper_id,
       count(*) FILTER (banding_points < 75) AS cheer_up,
       count(*) FILTER (banding_points >= 75 AND banding_points < 95) AS better_up,
       count(*) FILTER (banding_points >= 95) AS super_up
FROM $exams
WHERE paper_id IS NOT NULL AND event_date IS NOT NULL AND banding_points >= 0
GROUP BY ALL
