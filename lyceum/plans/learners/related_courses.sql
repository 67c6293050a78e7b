WITH audiences AS (
    SELECT course_id, list(DISTINCT uid) AS learners
    FROM $reports
    WHERE uid IS NOT NULL AND course_id IS NOT NULL AND played > 20
    GROUP BY ALL
),
pairs AS (
    SELECT own.course_id, other.course_id AS related_course_id,
           len(list_intersect(own.learners, other.learners)) AS shared_learners,
           shared_learners / list_unique(own.learners || other.learners) AS similarity
    FROM audiences AS own JOIN audiences AS other ON own.course_id <> other.course_id
)
SELECT course_id, related_course_id,
       (row_number() OVER (
           PARTITION BY course_id ORDER BY similarity DESC, shared_learners DESC, related_course_id
       ))::INT AS place,
       shared_learners, similarity
FROM pairs
WHERE shared_learners > 0
QUALIFY place <= 5
