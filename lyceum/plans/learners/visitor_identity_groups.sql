-- Every device's name travels along the links, and a node keeps the lowest name that has reached it.
WITH RECURSIVE seen AS (
    SELECT 'device:' || mid AS device, 'user:' || uid AS account, mid
    FROM (
        SELECT mid, uid FROM video_feed
        UNION
        SELECT line ->> '$.common.mid', line ->> '$.common.uid' FROM $raw_lines WHERE topic = 'ods_log'
    )
    WHERE mid <> 'mid_000000'
),
links AS MATERIALIZED (
    SELECT unnest([device, account]) AS node, unnest([account, device]) AS neighbour FROM seen WHERE account IS NOT NULL
),
named(node, group_id) USING KEY (node) AS (
    SELECT DISTINCT device, mid FROM seen
    UNION ALL
    SELECT neighbour, min(named.group_id)
    FROM named
    JOIN links USING (node)
    LEFT JOIN recurring.named AS known ON known.node = neighbour
    WHERE known.group_id IS NULL OR named.group_id < known.group_id
    GROUP BY neighbour
)
SELECT split_part(node, ':', 1) AS node_type, node[strpos(node, ':') + 1:] AS node_id, group_id,
       count(*) FILTER (node_type = 'device') OVER (PARTITION BY group_id) AS group_devices,
       count(*) FILTER (node_type = 'user') OVER (PARTITION BY group_id) AS group_users
FROM named
