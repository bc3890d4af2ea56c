-- uses: history
SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(region) = 0 THEN 'region' END,
           CASE WHEN grouping(category_id) = 0 THEN 'category_id' END,
           CASE WHEN grouping(month_start) = 0 THEN 'month_start' END), ''), 'all') AS grouped_by,
       region, category_id, month_start, count(*) AS n_rows,
       count(DISTINCT video_id) AS n_videos, count(DISTINCT channel_title) AS n_channels,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM (SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM history)
WHERE snapshot_date IS NOT NULL
GROUP BY CUBE (region, category_id, month_start)
HAVING count(*) > 0
