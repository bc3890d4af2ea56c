-- uses: tagged
SELECT tag, n_videos, n_regions, n_channels, total_peak_views
FROM (
    SELECT tag, count(DISTINCT video_id) AS n_videos, count(DISTINCT region) AS n_regions,
           count(DISTINCT channel_title) AS n_channels
    FROM tagged
    WHERE video_id IS NOT NULL
    GROUP BY tag)
JOIN (
    SELECT tag, coalesce(sum(peak), 0)::BIGINT AS total_peak_views
    FROM (SELECT tag, max(views) AS peak FROM tagged WHERE video_id IS NOT NULL
          GROUP BY tag, video_id)
    GROUP BY tag) USING (tag)
