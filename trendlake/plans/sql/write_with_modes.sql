WITH batch AS (
    SELECT region, video_id, true AS is_new FROM raw_statistics
    WHERE region IN ('ca', 'gb', 'us')
), existing AS (
    SELECT region, video_id, false AS is_new FROM video_statistics
)
SELECT write_mode, region,
       count(*) FILTER (NOT is_new) AS n_old_rows,
       count(*) FILTER (is_new) AS n_new_rows,
       count(DISTINCT video_id) AS n_videos
FROM (
    SELECT unnest(['append', 'overwrite', 'overwrite_partitions']) AS write_mode, * FROM batch
    UNION ALL
    SELECT 'append', * FROM existing
    UNION ALL
    SELECT 'overwrite_partitions', * FROM existing ANTI JOIN batch USING (region))
GROUP BY write_mode, region
