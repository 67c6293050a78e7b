WITH events AS (SELECT *, line -> 'common' AS common, json_object('ts', line -> 'ts') AS stamp FROM $log_events),
records AS (
    SELECT seq, 'start' AS topic, [start] AS layers FROM events WHERE start IS NOT NULL
    UNION ALL SELECT seq, 'display', displays || [stamp, common] FROM events WHERE displays IS NOT NULL
    UNION ALL SELECT seq, 'action', actions || [common] FROM events WHERE actions IS NOT NULL
    UNION ALL SELECT seq, 'video', [common, stamp, video] FROM events WHERE video IS NOT NULL
    UNION ALL SELECT seq, 'page', [common, stamp] FROM events WHERE page IS NOT NULL
    UNION ALL SELECT seq, 'err', [line, '{"displays": null, "actions": null, "appVideo": null, "page": null}'::JSON]
              FROM events WHERE err IS NOT NULL
),
stacked AS (SELECT seq, topic, unnest(layers) AS layer, generate_subscripts(layers, 1) AS height FROM records),
fields AS (
    SELECT seq, topic, field, layer ->> field AS text
    FROM (SELECT *, unnest(json_keys(layer)) AS field FROM stacked)
    QUALIFY height = max(height) OVER (PARTITION BY seq, topic, field) AND text IS NOT NULL
)
SELECT seq, topic,
       coalesce(string_agg(field, ',' ORDER BY field), '') AS field_names,
       max(text) FILTER (field = 'mid') AS mid,
       max(text) FILTER (field = 'item') AS item,
       try_cast(max(text) FILTER (field = 'ts' AND regexp_full_match(text, '-?[0-9]+')) AS BIGINT) AS ts
FROM records LEFT JOIN fields USING (seq, topic)
GROUP BY ALL
