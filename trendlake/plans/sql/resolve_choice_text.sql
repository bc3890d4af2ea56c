SELECT source_key, video_id,
       try_cast(regexp_extract(views, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
           AS views_long,
       try_cast(regexp_extract(lower(views), '^[\s\v]*(true|false)[\s\v]*$', 1) AS BOOLEAN)
           AS views_boolean,
       CASE WHEN views_long IS NULL AND views_boolean IS NULL
                 AND regexp_matches(views, '[^\s\v]') THEN views END
           AS views_string,
       try_cast(regexp_extract(likes, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
           AS likes_long,
       try_cast(regexp_extract(lower(likes), '^[\s\v]*(true|false)[\s\v]*$', 1) AS BOOLEAN)
           AS likes_boolean,
       CASE WHEN likes_long IS NULL AND likes_boolean IS NULL
                 AND regexp_matches(likes, '[^\s\v]') THEN likes END
           AS likes_string,
       try_cast(regexp_extract(comments_disabled, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
           AS comments_disabled_long,
       try_cast(regexp_extract(lower(comments_disabled), '^[\s\v]*(true|false)[\s\v]*$', 1) AS BOOLEAN)
           AS comments_disabled_boolean,
       CASE WHEN comments_disabled_long IS NULL AND comments_disabled_boolean IS NULL
                 AND regexp_matches(comments_disabled, '[^\s\v]') THEN comments_disabled END
           AS comments_disabled_string
FROM raw_statistics
