-- The lines of all raw topics. `line` is null unless the payload is a strict JSON object; its numbers are quoted,
-- which keeps them as written. DuckDB itself would also accept trailing commas, NaN and Infinity.
SELECT *,
       CASE WHEN regexp_full_match(line ->> 'ts', '-?[0-9]+') THEN try_cast(line ->> 'ts' AS BIGINT) END AS ts
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN regexp_replace(payload, '"((?:[^"\\]|\\.)*)"|(-?[0-9][-+.eE0-9]*)', '"\1\2"', 'g')
           END::JSON AS line
    FROM (
        SELECT 'ods_log' AS topic, * FROM ods_log
        UNION ALL SELECT 'ods_db', * FROM ods_db
        UNION ALL SELECT 'config_changes', * FROM config_changes
    )
)
