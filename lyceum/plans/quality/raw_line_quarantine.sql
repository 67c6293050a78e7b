SELECT topic, seq,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN line IS NULL THEN 'not_object'
            WHEN topic = 'ods_log' AND (line ->> '$.common.mid') IS NULL THEN 'no_mid'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN topic = 'ods_db' AND (line ->> 'type') IN ('insert', 'update', 'delete', 'bootstrap-insert')
                 AND coalesce(len(json_keys(line, '$.data')), 0) = 0 THEN 'no_data'
       END AS reason,
       payload
FROM $raw_lines
WHERE topic <> 'config_changes' AND reason IS NOT NULL
