-- uses: snapshots
WITH charts AS (
    SELECT region, snapshot_date, list(DISTINCT video_id) AS videos FROM snapshots GROUP BY ALL
), debuts AS (
    SELECT region, snapshot_date, count(*) AS n
    FROM (SELECT region, min(snapshot_date) AS snapshot_date
          FROM snapshots GROUP BY region, video_id)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(videos) OVER (PARTITION BY region ORDER BY snapshot_date), [])
               AS previous_videos
    FROM charts
)
SELECT region, snapshot_date, len(videos) AS n_videos, coalesce(n, 0) AS n_debuts,
       len(list_intersect(videos, previous_videos)) AS n_stayed,
       n_videos - n_debuts - n_stayed AS n_returned,
       len(previous_videos) - n_stayed AS n_dropped
FROM compared LEFT JOIN debuts USING (region, snapshot_date)
