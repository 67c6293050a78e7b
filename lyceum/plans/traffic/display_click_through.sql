WITH shown AS (
    SELECT seq, mid, actions, unnest(displays) AS display, generate_subscripts(displays, 1)::INT AS slot
    FROM $log_events
),
course_impressions AS (
    SELECT mid, slot, display ->> 'item' AS course_id,
           [(act ->> 'item') FOR act IN actions IF (act ->> 'action_id') = 'click'] AS clicks,
           slot = min(slot) OVER (PARTITION BY seq, course_id) AS is_first
    FROM shown
    WHERE (display ->> 'item_type') = 'course_id' AND course_id IS NOT NULL
)
SELECT course_id, slot, course_name, count(*) AS impressions,
       count(*) FILTER (is_first AND list_contains(clicks, course_id)) AS clicked,
       count(DISTINCT mid) AS devices, clicked / impressions AS click_rate
FROM course_impressions LEFT JOIN dim_course_info ON id = course_id
GROUP BY course_id, slot, course_name
