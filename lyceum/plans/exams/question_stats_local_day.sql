SELECT local_day || ' 00:00:00' AS stt, (local_day + 1) || ' 00:00:00' AS edt,
       epoch(local_day - INTERVAL 8 HOUR)::BIGINT AS start_ts,
       question_id,
       count(*) FILTER (correct) AS correct_count,
       count(*) AS answer_times,
       count(DISTINCT user_id) FILTER (correct) AS correct_uct,
       count(DISTINCT user_id) AS answer_uct,
       correct_uct / answer_uct AS rate
FROM (SELECT *, (event_time + INTERVAL 8 HOUR)::DATE AS local_day FROM $answers)
WHERE question_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY local_day, question_id
