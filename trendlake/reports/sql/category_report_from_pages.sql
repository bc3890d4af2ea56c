-- uses: typed_extracted, titles
SELECT region, category_title, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(sum(likes), 0)::BIGINT AS total_likes
FROM typed_extracted JOIN titles USING (category_id)
WHERE region_code IN ('CA', 'GB', 'US')
GROUP BY region, category_title
