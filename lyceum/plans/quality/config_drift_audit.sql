WITH rules AS (SELECT * FROM $routing_rules),
listed AS (SELECT source_table, unnest(sink_columns) AS field_name, true AS is_listed FROM rules),
sent AS (
    SELECT seq, source_table, data, unnest(json_keys(data)) AS field_name
    FROM $changes
    WHERE is_upsert AND source_table IS NOT NULL
)
SELECT source_table, field_name,
       count(seq) AS sent_count,
       count(seq) FILTER ((data ->> field_name) IS NULL) AS null_count,
       min(seq) AS first_seq,
       CASE WHEN source_table NOT IN (SELECT source_table FROM rules) THEN 'no_rule'
            WHEN count(seq) = 0 THEN 'never_sent'
            WHEN is_listed THEN 'kept'
            ELSE 'pruned'
       END AS status
FROM (SELECT * FROM sent FULL JOIN listed USING (source_table, field_name))
GROUP BY source_table, field_name, is_listed
