-- uses: typed_raw
SELECT 'history' AS origin, region, video_id, trending_date, title, category_id, views, loaded_at
FROM video_statistics
UNION ALL BY NAME
SELECT 'landing' AS origin, region, video_id, trending_date, title, category_id, views,
       source_key, landed_at
FROM typed_raw
