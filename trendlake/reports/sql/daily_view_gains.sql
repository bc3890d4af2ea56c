-- uses: snapshots
SELECT *, view_gain / (snapshot_date - previous_date) AS gain_per_day
FROM (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_date,
           views - lag(views) OVER by_date AS view_gain
    FROM (SELECT region, video_id, snapshot_date, max(views) AS views
          FROM snapshots WHERE views > 0 GROUP BY ALL)
    WINDOW by_date AS (PARTITION BY region, video_id ORDER BY snapshot_date))
