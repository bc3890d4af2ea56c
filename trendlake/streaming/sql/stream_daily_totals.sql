-- uses: history
SELECT region, snapshot_date, count(*) AS n_rows,
       count(*) FILTER (loaded_at::DATE >= snapshot_date + 2) AS n_late_rows,
       coalesce(sum(views), 0)::BIGINT AS total_views, max(views) AS max_views,
       max(loaded_at) AS last_loaded_at
FROM history
WHERE snapshot_date IS NOT NULL
GROUP BY region, snapshot_date
