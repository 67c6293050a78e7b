WITH distinct_answers AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(score, ' *-?[0-9]+(\.[0-9]+)? *') THEN score::DECIMAL(38, 12) END AS earned
    FROM $answers
)
SELECT seq, exam.exam_id,
       count(given.exam_id) AS answers,
       count(*) FILTER (correct) AS correct_answers,
       coalesce(sum(earned), 0)::DOUBLE AS answer_score,
       CASE WHEN answers = 0 THEN 'no_answers'
            WHEN points IS NULL THEN 'bad_score'
            WHEN abs(exam.score::DECIMAL(38, 12) - coalesce(sum(earned), 0)) > 0.005 THEN 'mismatch'
            ELSE 'ok'
       END AS status
FROM (SELECT * FROM $exams WHERE exam_id IS NOT NULL AND ts IS NOT NULL) AS exam
LEFT JOIN distinct_answers AS given ON given.exam_id = exam.exam_id AND abs(given.ts::HUGEINT - exam.ts) <= 60
GROUP BY seq, exam.exam_id, exam.score, points
