-- uses: extracted
SELECT page_id, item_no, region, trending_date, video_id, title, tags, views, likes,
       ratings_disabled
FROM extracted
WHERE region_code IN ('US', 'CA', 'IN')
