WITH checked AS (
    SELECT *,
           [try_cast(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
            FOR text IN [category_id, views, likes, dislikes, comment_count]] AS integers,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN try_strptime('20' || trending_date, '%Y.%d.%m') END AS day
    FROM raw_statistics
)
SELECT source_key, region, video_id, trending_date,
       CASE WHEN video_id = 'video_id' THEN 'header_row' ELSE concat_ws(',',
           CASE WHEN coalesce(video_id, '') = '' THEN 'missing_id' END,
           CASE WHEN day IS NULL THEN 'bad_date' END,
           CASE WHEN category_id <> '' AND integers[1] IS NULL THEN 'bad_category' END,
           CASE WHEN len([n FOR n IN integers[2:] IF n >= 0]) < 4 THEN 'bad_count' END,
           CASE WHEN len([flag FOR flag IN [comments_disabled, ratings_disabled]
                          IF regexp_full_match(lower(flag), '[\s\v]*(true|false)[\s\v]*')]) < 2
                THEN 'bad_flag' END,
           CASE WHEN NOT regexp_full_match(region, '[a-z]{2}') THEN 'bad_region' END)
       END AS reasons
FROM checked
WHERE reasons <> ''
