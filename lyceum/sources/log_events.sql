-- The usable lines of the behaviour log. A part is null unless it has the right type and the line is no app launch.
SELECT seq, line, ts, start,
       line ->> '$.common.mid' AS mid,
       line ->> '$.common.is_new' AS is_new,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts)::DATE END AS event_date,
       CASE WHEN start IS NULL AND json_type(line, '$.page') = 'OBJECT' THEN line -> 'page' END AS page,
       CASE WHEN start IS NULL AND json_type(line, '$.err') = 'OBJECT' THEN line -> 'err' END AS err,
       CASE WHEN start IS NULL AND json_type(line, '$.appVideo') = 'OBJECT' THEN line -> 'appVideo' END AS video,
       CASE WHEN start IS NULL AND json_type(line, '$.displays') = 'ARRAY' THEN line -> '$.displays[*]' END AS displays,
       CASE WHEN start IS NULL AND json_type(line, '$.actions') = 'ARRAY' THEN line -> '$.actions[*]' END AS actions
FROM (SELECT *, CASE WHEN json_type(line, '$.start') = 'OBJECT' THEN line -> 'start' END AS start FROM $raw_lines)
WHERE topic = 'ods_log' AND mid IS NOT NULL AND ts IS NOT NULL
