-- The well-formed lines of the change log. `data` is null unless it is an object.
SELECT seq, arrived_at, payload, line, ts,
       line ->> 'database' AS db,
       line ->> 'table' AS source_table,
       line ->> 'type' AS change_type,
       db = 'edu' AND change_type IN ('insert', 'update', 'bootstrap-insert') AS is_upsert,
       CASE WHEN json_type(line, '$.data') = 'OBJECT' THEN line -> 'data' END AS data,
       data ->> 'id' AS id,
       CASE WHEN ts BETWEEN -62135596800 AND 253402300799 THEN epoch_ms(ts * 1000) END AS event_time
FROM $raw_lines
WHERE topic = 'ods_db' AND line IS NOT NULL
