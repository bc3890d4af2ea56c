-- uses: region_names
SELECT 'category' AS dimension, region AS doc_region,
       row_number() OVER (PARTITION BY region ORDER BY category_id)::INT - 1 AS item_no,
       category_id::VARCHAR AS id, title
FROM (
    SELECT region, category_id,
           first(category_title ORDER BY loaded_at DESC, category_title DESC) AS title
    FROM video_categories
    WHERE region IS NOT NULL AND category_id IS NOT NULL AND category_title IS NOT NULL
    GROUP BY region, category_id)
UNION ALL
SELECT 'region', '', row_number() OVER (ORDER BY region)::INT - 1, region, region_name
FROM region_names
WHERE region IS NOT NULL AND region_name IS NOT NULL
