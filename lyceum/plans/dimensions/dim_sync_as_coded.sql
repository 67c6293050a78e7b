WITH rules AS (SELECT * FROM $rule_events),
stripped AS (
    SELECT seq, arrived_at, replace(source_table, 'bootstrap-', '') AS source_table,
           replace(data, 'bootstrap-', '')::JSON AS data
    FROM $changes
    WHERE is_upsert
),
routed AS (
    SELECT stripped.*, op, sink_table, sink_columns, data ->> sink_pk AS row_key
    FROM stripped
    JOIN rules ON rules.source_table = stripped.source_table AND rules.arrived_at <= stripped.arrived_at
    WHERE source_type = 'ALL'
    QUALIFY row_number() OVER (PARTITION BY stripped.seq ORDER BY rules.arrived_at DESC, rules.seq DESC) = 1
),
latest AS (
    SELECT *
    FROM routed
    WHERE op <> 'd' AND sink_table IS NOT NULL AND row_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM rules
        WHERE rules.op IN ('u', 'd') AND rules.sink_type = 'dim'
          AND rules.sink_table = routed.sink_table AND rules.arrived_at > routed.arrived_at
    )
    QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY arrived_at DESC, seq DESC) = 1
)
SELECT sink_table, row_key, column_name, CASE WHEN column_name <> '' THEN data ->> column_name END AS column_value
FROM latest, unnest(sink_columns) AS listed(column_name)
