-- Every config line with the rule that it is about.
SELECT seq, arrived_at, coalesce(line ->> 'op', '') AS op,
       rule ->> 'source_table' AS source_table,
       rule ->> 'source_type' AS source_type,
       rule ->> 'sink_table' AS sink_table,
       rule ->> 'sink_type' AS sink_type,
       coalesce(list_distinct(string_split(rule ->> 'sink_columns', ',')), []) AS sink_columns,
       coalesce(rule ->> 'sink_pk', 'id') AS sink_pk
FROM (SELECT *, line -> if((line ->> 'op') = 'd', 'before', 'after') AS rule FROM $raw_lines)
WHERE topic = 'config_changes' AND source_table IS NOT NULL
