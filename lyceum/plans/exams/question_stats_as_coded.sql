SELECT event_time::DATE || ' 00:00:00' AS stt, (event_time::DATE + 1) || ' 00:00:00' AS edt, question_id,
       count(*) FILTER (correct) AS correct_count,
       count(*) AS answer_times,
       correct_count AS correct_uct,
       answer_times AS answer_uct,
       correct_count / answer_times AS rate
FROM $answers
WHERE question_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY stt, edt, question_id
