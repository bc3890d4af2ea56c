-- uses: typed_extracted, document_items
WITH categories AS (
    SELECT integer_id AS category_id,
           first(string_title ORDER BY landed_at DESC, string_title DESC) AS category_title
    FROM document_items
    WHERE starts_with(object_key, 'categories/') AND string_title IS NOT NULL
    GROUP BY integer_id
), regions AS (
    SELECT item ->> '$.id' AS region,
           first(string_title ORDER BY landed_at DESC, string_title DESC) AS region_name
    FROM document_items
    WHERE starts_with(object_key, 'regions/') AND string_title IS NOT NULL
    GROUP BY region
)
SELECT region, fetched_at::DATE AS snapshot_date, video_id, title, category_id, views, likes,
       category_title, region_name
FROM typed_extracted
JOIN categories USING (category_id)
LEFT JOIN regions USING (region)
WHERE region_code IN ('US', 'CA')
