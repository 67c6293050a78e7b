SELECT exam.seq, exam_id, user_id, exam.course_id, score, sum(coalesce(played, 0))::BIGINT AS watch_sec,
       count(DISTINCT video_id) AS videos, min(exam.ts::HUGEINT * 1000 - report.ts)::BIGINT AS idle_ms
FROM $exams AS exam
LEFT JOIN (SELECT * FROM $reports WHERE played IS NOT NULL) AS report
       ON uid = user_id AND report.course_id = exam.course_id
      AND exam.ts::HUGEINT * 1000 - report.ts BETWEEN 1 AND 7 * 86400000
WHERE user_id IS NOT NULL AND exam.ts IS NOT NULL AND exam.course_id IS NOT NULL
GROUP BY ALL
