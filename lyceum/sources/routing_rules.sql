-- The routing rule that each source table is left with.
SELECT * EXCLUDE (seq, arrived_at)
FROM $rule_events
WHERE source_type = 'ALL'
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY seq DESC) = 1 AND op <> 'd'
