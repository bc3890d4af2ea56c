-- uses: document_items
WITH entries AS (
    SELECT region, category_id, category_title, loaded_at AS as_of, true AS is_existing
    FROM video_categories
    UNION ALL
    SELECT nullif(regexp_extract(object_key, '^categories/region=([^/]+)/', 1), ''),
           integer_id, string_title, landed_at, false
    FROM document_items
), merged AS (
    SELECT region, category_id, max(as_of) AS as_of,
           first(category_title ORDER BY as_of DESC, category_title DESC) AS new_title,
           first(category_title ORDER BY as_of DESC, category_title DESC) FILTER (is_existing)
               AS old_title
    FROM entries
    WHERE region IS NOT NULL AND category_id IS NOT NULL AND category_title IS NOT NULL
    GROUP BY region, category_id
)
SELECT region, category_id, new_title AS category_title, as_of,
       CASE WHEN old_title IS NULL THEN 'inserted'
            WHEN old_title <> new_title THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM merged
