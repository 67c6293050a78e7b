WITH failures AS (
    SELECT 'dim_test_paper' AS dim_table, paper_id AS missing_id, seq
    FROM exam_paper_feed ANTI JOIN dim_test_paper ON id = paper_id
    UNION ALL
    SELECT 'dim_course_info', course_id, seq
    FROM exam_paper_feed
    JOIN dim_test_paper AS paper ON paper.id = paper_id
    ANTI JOIN dim_course_info AS course ON course.id = course_id
    UNION ALL
    SELECT 'dim_video_info', video_id, seq
    FROM video_feed ANTI JOIN dim_video_info ON id = video_id
    UNION ALL
    SELECT 'dim_chapter_info', chapter_id, seq
    FROM video_feed
    JOIN dim_video_info AS video ON video.id = video_id
    ANTI JOIN dim_chapter_info AS chapter ON chapter.id = chapter_id
)
SELECT dim_table, missing_id, count(*) AS fact_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM failures
GROUP BY ALL
