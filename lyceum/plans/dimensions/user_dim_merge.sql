WITH changed AS (
    SELECT id, data ->> 'login_name' AS login_name, data ->> 'nick_name' AS nick_name,
           data ->> 'user_level' AS user_level, data ->> 'birthday' AS birthday, data ->> 'gender' AS gender,
           data ->> 'create_time' AS create_time, data ->> 'operate_time' AS operate_time
    FROM $changes
    WHERE is_upsert AND source_table = 'user_info' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
different AS (SELECT * FROM changed EXCEPT SELECT * FROM dim_user_info)
SELECT *, if(id IN (SELECT id FROM dim_user_info), 'updated', 'inserted') AS outcome FROM different
UNION ALL
SELECT *, 'unchanged' FROM dim_user_info ANTI JOIN different USING (id)
