WITH records AS (
    SELECT source_table, change_type, data ->> 'user_id' AS user_id, data ->> 'course_id' AS course_id,
           data ->> 'deleted' AS deleted,
           CASE WHEN source_table = 'review_info' AND regexp_full_match(data ->> 'review_stars', '[1-5]')
                THEN (data ->> 'review_stars')::INT
           END AS stars
    FROM $changes
    WHERE db = 'edu' AND source_table IN ('cart_info', 'favor_info', 'review_info')
      AND (is_upsert OR change_type = 'delete') AND id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY ts DESC, seq DESC) = 1
)
SELECT course_id, course_name,
       count(DISTINCT user_id) FILTER (source_table = 'cart_info') AS cart_users,
       count(DISTINCT user_id) FILTER (source_table = 'favor_info') AS favor_users,
       count(DISTINCT user_id) FILTER (source_table = 'review_info') AS reviewers,
       count(stars) AS ratings, avg(stars) AS average_stars
FROM records LEFT JOIN dim_course_info ON id = course_id
WHERE change_type <> 'delete' AND user_id IS NOT NULL AND course_id IS NOT NULL AND deleted IS DISTINCT FROM '1'
GROUP BY ALL
