WITH changes AS (SELECT * FROM $changes WHERE is_upsert),
exams AS (
    SELECT seq, id AS exam_id, data ->> 'paper_id' AS paper_id
    FROM changes
    WHERE source_table = 'test_exam' AND change_type = 'insert'
),
versions AS (SELECT id, seq AS version_seq, data FROM changes WHERE source_table = 'test_paper')
SELECT exams.*,
       if(version_seq IS NULL, paper.course_id, data ->> 'course_id') AS course_id,
       if(version_seq IS NULL, paper.paper_title, data ->> 'paper_title') AS paper_title,
       CASE WHEN version_seq IS NOT NULL THEN 'change' WHEN paper.id IS NULL THEN 'missing' ELSE 'stored' END AS origin,
       version_seq
FROM exams
LEFT JOIN versions ON versions.id = paper_id AND version_seq < seq
LEFT JOIN dim_test_paper AS paper ON paper.id = paper_id
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY version_seq DESC) = 1
