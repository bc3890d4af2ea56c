-- uses: titles
WITH own AS (
    SELECT region, category_id,
           first(category_title ORDER BY loaded_at DESC, category_title DESC) AS own_title
    FROM video_categories
    WHERE category_title IS NOT NULL
    GROUP BY region, category_id
)
SELECT region, trending_date, video_id, category_id, views,
       coalesce(own_title, titles.category_title) AS category_title,
       CASE WHEN own_title IS NOT NULL THEN 'region'
            WHEN titles.category_title IS NOT NULL THEN 'any'
            ELSE 'none' END AS match_level
FROM video_statistics
LEFT JOIN own USING (region, category_id)
LEFT JOIN titles USING (category_id)
