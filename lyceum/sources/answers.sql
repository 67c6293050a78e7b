-- Every row of the exam-question feed with its time, whether it is correct, and its tidied text if it is wrong.
SELECT *,
       CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN epoch_ms(ts * 1000) END AS event_time,
       coalesce(is_correct = '1', false) AS correct,
       CASE WHEN is_correct = '0' THEN nullif(trim(lower(answer), ' '), '') END AS wrong_answer
FROM exam_question_feed
