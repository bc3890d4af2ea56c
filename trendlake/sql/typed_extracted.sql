-- uses: extracted
-- Extracted rows with their category, views and likes as integers.
SELECT region_code, region, fetched_at, video_id, title,
       try_cast(regexp_extract(COLUMNS('^(category_id|views|likes)$'),
                               '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS '\1'
FROM extracted
