-- uses: history
WITH shown AS (
    SELECT region, snapshot_date, video_id, title, channel_title, category_id, views, likes, comment_count,
           loaded_at
    FROM history
), of_day AS (FROM shown WHERE snapshot_date = '2024-01-15')
SELECT 'day' AS lookup, * FROM of_day
UNION ALL
SELECT 'video', * FROM shown WHERE video_id = (SELECT min(nullif(video_id, '')) FROM of_day)
