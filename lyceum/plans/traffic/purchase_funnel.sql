WITH journeys AS (
    SELECT event_date, page ->> 'item' AS course_id, mid, list({'page': page ->> 'page_id', 'ts': ts}) AS seen
    FROM $dated_events
    WHERE (page ->> 'item_type') = 'course_id' AND course_id IS NOT NULL
    GROUP BY ALL
),
viewing AS (SELECT *, list_min([v.ts FOR v IN seen IF v.page = 'course_detail']) AS one FROM journeys),
carting AS (SELECT *, list_min([v.ts FOR v IN seen IF v.page = 'cart' AND v.ts > one]) AS two FROM viewing),
checking AS (SELECT *, list_min([v.ts FOR v IN seen IF v.page = 'checkout' AND v.ts > two]) AS three FROM carting),
paying AS (SELECT *, list_min([v.ts FOR v IN seen IF v.page = 'payment' AND v.ts > three]) AS four FROM checking)
SELECT event_date, course_id, count(one) AS viewed, count(two) AS carted, count(three) AS checked_out,
       count(four) AS paid, paid / viewed AS conversion
FROM paying
WHERE one IS NOT NULL
GROUP BY event_date, course_id
