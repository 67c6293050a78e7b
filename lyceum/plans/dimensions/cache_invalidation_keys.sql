SELECT upper(sink_table) || ':' || id AS cache_key, count(*) AS update_count, max(seq) AS last_seq
FROM $changes JOIN $routing_rules USING (source_table)
WHERE db = 'edu' AND change_type = 'update' AND sink_type = 'dim' AND cache_key IS NOT NULL
GROUP BY ALL
