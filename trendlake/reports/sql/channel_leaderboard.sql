WITH named AS (
    SELECT * FROM video_statistics WHERE video_id IS NOT NULL AND channel_title <> ''
), peaks AS (
    SELECT channel_title, sum(peak)::BIGINT AS total_peak_views, count(*) AS n_videos,
           first(video_id ORDER BY peak DESC, video_id) AS top_video_id
    FROM (SELECT channel_title, video_id, coalesce(max(views), 0) AS peak FROM named GROUP BY ALL)
    GROUP BY channel_title
), reach AS (
    SELECT channel_title, count(DISTINCT region) AS n_regions, count(*) AS n_rows
    FROM named
    GROUP BY channel_title
)
SELECT channel_title, rank() OVER (ORDER BY total_peak_views DESC) AS place, total_peak_views,
       n_videos, n_regions, n_rows, n_rows / sum(n_rows) OVER () AS row_share, top_video_id
FROM peaks JOIN reach USING (channel_title)
