-- uses: snapshots
-- What forecast_next_day_views returns beside its forecast.
WITH days AS (
    SELECT video_id, snapshot_date, max(views) AS views FROM snapshots WHERE views > 0 GROUP BY ALL
)
SELECT d.*, n.views AS actual_views
FROM days d LEFT JOIN days n ON n.video_id = d.video_id AND n.snapshot_date = d.snapshot_date + 1
WHERE d.snapshot_date >= '2024-02-01'
