SELECT seq, data ->> 'exam_id' AS exam_id, data ->> 'paper_id' AS paper_id, data ->> 'question_id' AS question_id,
       data ->> 'user_id' AS user_id, data ->> 'answer' AS answer, data ->> 'is_correct' AS is_correct,
       data ->> 'score' AS score, data ->> 'create_time' AS create_time, ts
FROM $changes
WHERE db = 'edu' AND source_table = 'test_exam_question' AND change_type = 'insert'
