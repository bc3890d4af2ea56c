-- uses: history
SELECT *, lag(snapshot_date) OVER by_date AS previous_date,
       total_views - lag(total_views) OVER by_date AS views_change,
       (total_views - lag(total_views) OVER by_date) / nullif(lag(total_views) OVER by_date, 0)
           AS change_ratio
FROM (
    SELECT region, snapshot_date, count(*) AS n_rows,
           coalesce(sum(views), 0)::BIGINT AS total_views
    FROM history
    WHERE snapshot_date IS NOT NULL
    GROUP BY region, snapshot_date)
WINDOW by_date AS (PARTITION BY region ORDER BY snapshot_date)
