SELECT seq, sink_table AS topic, replace(change_type, 'bootstrap-', '') AS op_type,
       map_from_entries([(name, data ->> name) FOR name IN json_keys(data) IF name IN sink_columns]) AS kept_values
FROM $changes JOIN $routing_rules USING (source_table)
WHERE is_upsert AND len(json_keys(data)) > 0
