WITH latest AS (
    SELECT sink_table, data ->> sink_pk AS row_key, sink_columns, data
    FROM $changes JOIN $routing_rules USING (source_table)
    WHERE is_upsert AND sink_type = 'dim' AND sink_table IS NOT NULL AND row_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY sink_table, row_key)
)
SELECT sink_table, row_key, column_name, CASE WHEN column_name <> '' THEN data ->> column_name END AS column_value
FROM latest, unnest(sink_columns) AS listed(column_name)
