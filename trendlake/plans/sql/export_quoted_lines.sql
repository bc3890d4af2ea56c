SELECT region,
       array_to_string(['"' || translate(coalesce(text, ''), chr(10) || '"', '') || '"' FOR text IN [
           video_id, trending_date, title, channel_title, category_id::VARCHAR, publish_time,
           tags, views::VARCHAR, likes::VARCHAR, dislikes::VARCHAR, comment_count::VARCHAR,
           thumbnail_link,
           CASE comments_disabled WHEN true THEN 'True' WHEN false THEN 'False' END,
           CASE ratings_disabled WHEN true THEN 'True' WHEN false THEN 'False' END,
           CASE video_error_or_removed WHEN true THEN 'True' WHEN false THEN 'False' END,
           description]], ',') AS csv_line
FROM video_statistics
