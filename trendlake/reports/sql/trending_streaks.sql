-- uses: snapshots
WITH days AS (
    SELECT DISTINCT region, video_id, snapshot_date,
           dense_rank() OVER (PARTITION BY region ORDER BY snapshot_date) AS snapshot_no,
           max(snapshot_date) OVER (PARTITION BY region) AS last_date
    FROM snapshots
), starts AS (
    SELECT *, snapshot_no - 1 IS DISTINCT FROM lag(snapshot_no) OVER (
               PARTITION BY region, video_id ORDER BY snapshot_date) AS is_start
    FROM days
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (
               PARTITION BY region, video_id ORDER BY snapshot_date)::INT AS streak_no
    FROM starts
)
SELECT region, video_id, streak_no, min(snapshot_date) AS start_date,
       max(snapshot_date) AS end_date, count(*) AS n_snapshots,
       max(snapshot_date) = max(last_date) AS still_running
FROM numbered
GROUP BY region, video_id, streak_no
