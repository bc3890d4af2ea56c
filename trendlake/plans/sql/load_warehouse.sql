-- uses: history, titles, region_names
SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views,
       likes, dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
       video_error_or_removed, description, region, snapshot_date, category_title,
       region_name
FROM history
JOIN titles USING (category_id)
LEFT JOIN region_names USING (region)
