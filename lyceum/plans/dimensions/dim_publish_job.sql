WITH layouts AS (
    SELECT dim_table, string_split(listed, ' ') AS names
    FROM (VALUES
        ('dim_user_info', 'login_name nick_name user_level birthday gender create_time operate_time'),
        ('dim_course_info', 'course_name subject_id actual_price course_introduce'),
        ('dim_chapter_info', 'chapter_name course_id is_free'),
        ('dim_video_info', 'video_name during_sec chapter_id'),
        ('dim_test_paper', 'paper_title course_id')
    ) layout(dim_table, listed)
), stored AS (
    SELECT 'dim_user_info' AS dim_table, id,
           [login_name, nick_name, user_level, birthday, gender, create_time, operate_time] AS texts
    FROM dim_user_info
    UNION ALL
    SELECT 'dim_course_info' AS dim_table, id,
           [course_name, subject_id, actual_price, course_introduce] AS texts
    FROM dim_course_info
    UNION ALL
    SELECT 'dim_chapter_info' AS dim_table, id,
           [chapter_name, course_id, is_free] AS texts
    FROM dim_chapter_info
    UNION ALL
    SELECT 'dim_video_info' AS dim_table, id,
           [video_name, during_sec, chapter_id] AS texts
    FROM dim_video_info
    UNION ALL
    SELECT 'dim_test_paper' AS dim_table, id,
           [paper_title, course_id] AS texts
    FROM dim_test_paper
), versions AS (
    SELECT dim_table, id, NULL::DATE AS release_date, texts FROM stored
    UNION ALL
    SELECT dim_table, id, make_timestamp(epoch_us(arrived_at))::DATE AS release_date, [data ->> name FOR name IN names]
    FROM $changes JOIN layouts ON dim_table = 'dim_' || source_table
    WHERE is_upsert AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dim_table, id, release_date ORDER BY seq DESC) = 1
), compared AS (
    SELECT *, lag(texts) OVER (PARTITION BY dim_table, id ORDER BY release_date NULLS FIRST) AS former FROM versions
)
SELECT dim_table, id, release_date, if(former IS NULL, 'insert', 'update') AS action, map(names, texts) AS row_values
FROM compared JOIN layouts USING (dim_table)
WHERE texts IS DISTINCT FROM former
