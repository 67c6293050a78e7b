WITH exams AS (
    SELECT change_type, data ->> 'paper_id' AS paper_id, data ->> 'score' AS score,
           CASE WHEN regexp_full_match(score, ' *-?[0-9]+(\.[0-9]+)? *') THEN score::FLOAT END AS points
    FROM $changes
    WHERE db = 'edu' AND source_table = 'test_exam' AND (is_upsert OR change_type = 'delete')
      AND id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)
SELECT paper_id,
       count(*) FILTER (points < 75) AS cheer_up,
       count(*) FILTER (points >= 75 AND points < 95) AS better_up,
       count(*) FILTER (points >= 95) AS super_up,
       count(*) FILTER (change_type = 'update') AS regraded
FROM exams
WHERE change_type <> 'delete' AND paper_id IS NOT NULL AND points >= 0
GROUP BY ALL
