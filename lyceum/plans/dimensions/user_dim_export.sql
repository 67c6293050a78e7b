SELECT id, login_name AS loginName, nick_name AS nickName, user_level AS userLevel, birthday, gender,
       create_time AS createTime, operate_time AS operateTime,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday >= '0001'
            THEN epoch_ms(try_cast(birthday AS DATE))
       END AS birthdayTs
FROM dim_user_info
