WITH kept AS (
    SELECT * FROM $exams
    WHERE points >= 0 AND COLUMNS(['exam_id', 'user_id', 'paper_id', 'ts']) IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY exam_id)
)
SELECT user_id, paper_id,
       count(*) AS attempts,
       arg_min(points, attempt) AS first_score,
       arg_max(points, attempt) AS last_score,
       max(points) AS best_score,
       min(attempt) FILTER (points >= 75) AS attempts_to_75,
       try_cast(max(ts)::HUGEINT - min(ts) AS BIGINT) AS span_sec
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, paper_id ORDER BY ts, seq) AS attempt FROM kept)
GROUP BY ALL
