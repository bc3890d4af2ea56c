-- uses: typed_raw
WITH loaded AS (
    SELECT 1 AS load_no, * FROM video_statistics
    UNION ALL BY NAME
    SELECT 2 AS load_no, *, landed_at AS loaded_at FROM typed_raw WHERE region IN ('ca', 'gb', 'us')
), first_seen AS (
    SELECT *, min((load_no, loaded_at)) OVER (
        PARTITION BY video_id, title, channel_title, category_id, publish_time, tags, thumbnail_link,
                     description) AS first_seen
    FROM loaded
    WHERE video_id <> ''
)
SELECT load_no, region, trending_date, video_id,
       dense_rank() OVER (
           PARTITION BY video_id
           ORDER BY first_seen, title NULLS FIRST, channel_title NULLS FIRST, category_id NULLS FIRST,
                    publish_time NULLS FIRST, tags NULLS FIRST, thumbnail_link NULLS FIRST,
                    description NULLS FIRST)::INT AS profile_no,
       title, channel_title, category_id, publish_time, tags, thumbnail_link, description, views, loaded_at
FROM first_seen
