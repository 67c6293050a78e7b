-- Every row of the exam-paper feed with its parsed values, which are null where the text is unusable, and its course.
SELECT feed.*, paper.course_id,
       CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN epoch_ms(ts * 1000)::DATE END AS event_date,
       CASE WHEN regexp_full_match(score, ' *-?[0-9]+(\.[0-9]+)? *') THEN score::DOUBLE END AS points,
       CASE WHEN points IS NOT NULL THEN score::FLOAT END AS banding_points,
       CASE WHEN regexp_full_match(duration_sec, ' *-?[0-9]+(\.[0-9]+)? *') THEN duration_sec::DOUBLE END AS duration
FROM exam_paper_feed AS feed
LEFT JOIN dim_test_paper AS paper ON paper.id = feed.paper_id
