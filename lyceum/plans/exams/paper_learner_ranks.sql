SELECT *,
       count(*) OVER (PARTITION BY paper_id) AS learners,
       rank() OVER (PARTITION BY paper_id ORDER BY best_score DESC) AS place,
       (rank() OVER (PARTITION BY paper_id ORDER BY best_score) - 1) / learners AS beaten_share
FROM (
    SELECT paper_id, user_id, max(points) AS best_score
    FROM $exams
    WHERE points >= 0 AND paper_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
