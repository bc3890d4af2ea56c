-- uses: history
SELECT region, snapshot_date, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       CASE WHEN min(loaded_at) >= TIMESTAMP '2024-02-01' THEN 'inserted'
            WHEN max(loaded_at) >= TIMESTAMP '2024-02-01' THEN 'updated'
            ELSE 'kept' END AS refresh_action
FROM history
WHERE snapshot_date IS NOT NULL
GROUP BY region, snapshot_date
