-- The title of each category that was loaded last, in any region.
SELECT category_id, category_title
FROM video_categories
WHERE category_title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY loaded_at DESC, category_title DESC) = 1
