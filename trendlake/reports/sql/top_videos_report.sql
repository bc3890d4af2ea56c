WITH peaks AS (
    SELECT * FROM video_statistics
    WHERE video_id IS NOT NULL AND views IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region, video_id
        ORDER BY views DESC, title DESC NULLS LAST, channel_title DESC NULLS LAST) = 1
)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY views DESC, video_id)::INT AS place,
       video_id, title, channel_title, views AS peak_views
FROM peaks
QUALIFY place <= 10
