-- The landed rows with cleansed types and their day.
SELECT video_id, trending_date, title, channel_title, publish_time, tags, thumbnail_link,
       description, region, source_key, landed_at,
       try_cast(regexp_extract(COLUMNS('^(category_id|views|likes|dislikes|comment_count)$'),
                               '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS '\1',
       try_cast(regexp_extract(lower(COLUMNS('^(.*_disabled|video_error_or_removed)$')),
                               '^[\s\v]*(true|false)[\s\v]*$', 1) AS BOOLEAN) AS '\1',
       CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS snapshot_date
FROM raw_statistics
