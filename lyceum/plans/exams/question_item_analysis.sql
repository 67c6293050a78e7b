WITH responses AS (
    SELECT paper_id, exam_id, question_id, max(correct::INT) AS earned
    FROM $answers
    WHERE COLUMNS(['paper_id', 'exam_id', 'question_id']) IS NOT NULL
    GROUP BY ALL
)
SELECT paper_id, question_id, count(*) AS responses, avg(earned) AS easiness,
       CASE WHEN min(earned) < max(earned) AND min(rest) < max(rest) THEN corr(earned, rest) END AS discrimination
FROM (SELECT *, sum(earned) OVER (PARTITION BY paper_id, exam_id) - earned AS rest FROM responses)
GROUP BY ALL
