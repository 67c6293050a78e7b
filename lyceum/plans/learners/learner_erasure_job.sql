WITH closed AS (
    SELECT id AS closed_user
    FROM $changes
    WHERE db = 'edu' AND source_table = 'user_info' AND (is_upsert OR change_type = 'delete')
      AND id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1 AND change_type = 'delete'
), owners AS (
    SELECT 'ods_db' AS table_name,
           CASE WHEN db = 'edu' THEN if(source_table = 'user_info', id, data ->> 'user_id') END AS owner
    FROM ods_db LEFT JOIN $changes USING (seq)
    UNION ALL SELECT 'ods_log', line ->> '$.common.uid' FROM $raw_lines WHERE topic = 'ods_log'
    UNION ALL SELECT 'dim_user_info', id FROM dim_user_info
    UNION ALL SELECT 'video_feed', uid FROM video_feed
    UNION ALL SELECT 'exam_paper_feed', user_id FROM exam_paper_feed
    UNION ALL SELECT 'exam_question_feed', user_id FROM exam_question_feed
)
SELECT name AS table_name, count(table_name) AS rows_before, count(closed_user) AS rows_erased,
       rows_before - rows_erased AS rows_after, count(DISTINCT closed_user) AS users_erased
FROM unnest(['ods_db', 'ods_log', 'dim_user_info', 'video_feed', 'exam_paper_feed', 'exam_question_feed']) listed(name)
LEFT JOIN owners ON table_name = name
LEFT JOIN closed ON closed_user = owner
GROUP BY name
