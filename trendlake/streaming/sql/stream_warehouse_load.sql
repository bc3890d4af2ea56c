-- uses: typed_raw, titles
SELECT region, snapshot_date, video_id, category_id, category_title, views, landed_at
FROM typed_raw LEFT JOIN titles USING (category_id)
WHERE region IN ('ca', 'gb', 'us') AND video_id <> '' AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, snapshot_date, video_id
    ORDER BY landed_at DESC, views DESC NULLS LAST, category_id DESC NULLS LAST) = 1
