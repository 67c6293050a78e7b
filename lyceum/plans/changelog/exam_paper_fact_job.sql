SELECT seq, id AS exam_id, data ->> 'user_id' AS user_id, data ->> 'paper_id' AS paper_id, data ->> 'score' AS score,
       data ->> 'duration_sec' AS duration_sec, data ->> 'submit_time' AS submit_time, ts
FROM $changes
WHERE db = 'edu' AND source_table = 'test_exam' AND change_type = 'insert'
