-- uses: history
SELECT region, isodow(published_at)::INT AS publish_weekday,
       hour(published_at)::INT AS publish_hour,
       count(*) AS n_videos, median(peak_views) AS median_peak_views
FROM (
    SELECT region, min(published_at) AS published_at, max(views) AS peak_views
    FROM history
    WHERE video_id IS NOT NULL
    GROUP BY region, video_id)
WHERE published_at IS NOT NULL
GROUP BY ALL
