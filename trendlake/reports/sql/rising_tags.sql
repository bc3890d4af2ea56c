-- uses: tagged, snapshots
WITH weekly AS (
    SELECT date_trunc('week', snapshot_date)::DATE AS week_start, tag,
           count(DISTINCT video_id) AS n_videos
    FROM tagged
    WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(b.n_videos, 0) AS previous_videos,
           w.n_videos - coalesce(b.n_videos, 0) AS gain
    FROM weekly w LEFT JOIN weekly b ON b.tag = w.tag AND b.week_start = w.week_start - 7
    WHERE w.week_start - 7 IN (SELECT date_trunc('week', snapshot_date)::DATE FROM snapshots)
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, tag)::INT AS place,
       tag, n_videos, previous_videos, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
