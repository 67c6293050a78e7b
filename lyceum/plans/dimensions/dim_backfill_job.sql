SELECT data ->> 'user_id' AS user_id, data ->> 'course_id' AS course_id, id, data ->> 'review_stars' AS review_stars,
       data ->> 'review_txt' AS review_txt, data ->> 'deleted' AS deleted
FROM $changes
WHERE is_upsert AND source_table = 'review_info' AND user_id IS NOT NULL AND course_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, course_id ORDER BY seq DESC) = 1
