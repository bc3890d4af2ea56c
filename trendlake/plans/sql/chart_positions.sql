-- uses: walked_pages, chart_items
SELECT w.run_id, w.region_code, items_before + item_no + 1 AS position,
       translate(item ->> '$.id', chr(10) || '"', '') AS video_id, page_id
FROM walked_pages w JOIN chart_items USING (page_id)
WHERE video_id IS NOT NULL
