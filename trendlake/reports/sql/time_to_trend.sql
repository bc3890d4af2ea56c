-- uses: snapshots
SELECT region, category_id, count(*) AS n_videos, count(*) FILTER (days < 0) AS n_negative,
       quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
       quantile_cont(days, 0.9) FILTER (days >= 0) AS p90_days,
       (max(days) FILTER (days >= 0))::INT AS max_days
FROM (
    SELECT region, category_id, min(snapshot_date) - min(published_at)::DATE AS days
    FROM snapshots
    WHERE published_at IS NOT NULL
    GROUP BY region, category_id, video_id)
GROUP BY region, category_id
