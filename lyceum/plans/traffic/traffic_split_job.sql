WITH events AS (SELECT * FROM $dated_events),
parts AS (
    SELECT seq, 'start' AS topic, [start] AS objects, 'entry' AS subject_field FROM events
    UNION ALL SELECT seq, 'page', [page], 'page_id' FROM events
    UNION ALL SELECT seq, 'video', [video], 'video_id' FROM events
    UNION ALL SELECT seq, 'err', [err], 'code' FROM events
    UNION ALL SELECT seq, 'display', displays, 'item' FROM events
    UNION ALL SELECT seq, 'action', actions, 'action_id' FROM events
),
elements AS (SELECT *, unnest(objects) AS part, generate_subscripts(objects, 1) AS place FROM parts)
SELECT seq, topic, (place - 1)::INT AS element_no, mid,
       if(is_new = '1' AND event_date <> first_day, '0', is_new) AS is_new,
       coalesce(
           CASE WHEN topic IN ('display', 'action') AND regexp_full_match(part ->> 'ts', '-?[0-9]+')
                THEN try_cast(part ->> 'ts' AS BIGINT)
           END,
           ts
       ) AS ts,
       part ->> subject_field AS subject
FROM elements JOIN events USING (seq)
WHERE json_type(part) = 'OBJECT'
