-- uses: extracted
SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
       likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
       video_error_or_removed, description, region
FROM extracted
WHERE is_object AND region_code IN ('US', 'CA', 'IN')
