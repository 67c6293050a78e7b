SELECT id AS exam_id, seq AS last_seq, change_type = 'delete' AS is_deleted,
       exam ->> 'user_id' AS user_id, exam ->> 'paper_id' AS paper_id, exam ->> 'score' AS score,
       exam ->> 'duration_sec' AS duration_sec, exam ->> 'submit_time' AS submit_time,
       count(*) OVER (PARTITION BY id) AS record_count
FROM (SELECT *, CASE WHEN is_upsert THEN data END AS exam FROM $changes)
WHERE db = 'edu' AND source_table = 'test_exam' AND (is_upsert OR change_type = 'delete') AND id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id)
