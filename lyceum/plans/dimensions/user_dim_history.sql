WITH states AS (
    SELECT id, data ->> 'user_level' AS user_level, data ->> 'nick_name' AS nick_name, ts, seq
    FROM $changes
    WHERE is_upsert AND source_table = 'user_info' AND id IS NOT NULL AND ts IS NOT NULL
    UNION ALL
    SELECT id, user_level, nick_name, NULL, NULL FROM dim_user_info
),
openings AS (
    SELECT * FROM states
    QUALIFY [user_level, nick_name]
        IS DISTINCT FROM lag([user_level, nick_name]) OVER (PARTITION BY id ORDER BY ts NULLS FIRST, seq)
)
SELECT id, (row_number() OVER history)::INT AS version_no, user_level, nick_name,
       ts AS valid_from, lead(ts) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY id ORDER BY ts NULLS FIRST, seq)
