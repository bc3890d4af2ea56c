-- uses: typed_extracted, document_items
WITH titled AS (
    SELECT integer_id AS category_id, string_title, landed_at,
           1 + (landed_at >= '2024-02-19')::INT + (landed_at >= '2024-02-26')::INT AS seen_in
    FROM document_items
    WHERE starts_with(object_key, 'categories/') AND string_title IS NOT NULL
), titles AS (
    SELECT category_id, load::INT AS loaded_in, min(seen_in) AS first_seen_in,
           first(string_title ORDER BY landed_at DESC, string_title DESC) AS category_title
    FROM titled JOIN range(1, 4) AS loads (load) ON seen_in <= load
    GROUP BY category_id, load
)
SELECT region, fetched_at::DATE AS snapshot_date, video_id, category_id, views, category_title,
       1 + (fetched_at >= '2024-02-19')::INT + (fetched_at >= '2024-02-26')::INT AS taken_in, loaded_in
FROM typed_extracted JOIN titles USING (category_id)
WHERE region_code IN ('US', 'CA') AND loaded_in = greatest(taken_in, first_seen_in)
