WITH sheets AS (
    SELECT paper_id, user_id, exam_id, min(ts)::HUGEINT AS handed_in,
           list(DISTINCT to_json([question_id, wrong_answer])::VARCHAR) FILTER (wrong_answer IS NOT NULL) AS mistakes
    FROM $answers
    WHERE COLUMNS(['paper_id', 'exam_id', 'user_id', 'question_id', 'ts']) IS NOT NULL
    GROUP BY ALL
)
SELECT a.paper_id, a.user_id AS user_a, a.exam_id AS exam_a, b.user_id AS user_b, b.exam_id AS exam_b,
       len(list_intersect(a.mistakes, b.mistakes)) AS shared_mistakes,
       shared_mistakes / (len(a.mistakes) + len(b.mistakes) - shared_mistakes) AS similarity,
       abs(a.handed_in - b.handed_in)::BIGINT AS gap_sec
FROM sheets AS a
JOIN sheets AS b ON a.paper_id = b.paper_id AND a.user_id < b.user_id AND abs(a.handed_in - b.handed_in) <= 180
WHERE shared_mistakes >= 3 AND similarity >= 0.75
