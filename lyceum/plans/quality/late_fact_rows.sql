WITH dated AS (
    SELECT 'exam_paper_feed' AS feed, seq, event_date, ts * 1000 AS ms FROM $exams WHERE event_date IS NOT NULL
    UNION ALL
    SELECT 'video_feed', seq, event_date, ts FROM $reports WHERE event_date IS NOT NULL
)
SELECT feed, seq, event_date,
       min(seq) OVER (
           PARTITION BY feed ORDER BY event_date GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
       ) AS closed_by_seq,
       max(ms) OVER so_far - ms AS behind_ms
FROM dated
WINDOW so_far AS (PARTITION BY feed ORDER BY seq)
QUALIFY event_date < max(event_date) OVER so_far
