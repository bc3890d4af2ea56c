-- uses: history, typed_raw
WITH slices AS (
    SELECT is_old, region, snapshot_date,
           {n_rows: count(*), n_videos: count(DISTINCT nullif(video_id, '')),
            total_views: coalesce(sum(views), 0)::BIGINT} AS figures
    FROM (SELECT true AS is_old, * FROM history
          UNION ALL BY NAME
          SELECT false AS is_old, * FROM typed_raw WHERE region IN ('ca', 'gb', 'us'))
    WHERE snapshot_date IS NOT NULL
    GROUP BY is_old, region, snapshot_date
), decided AS (
    SELECT region, snapshot_date,
           any_value(figures) FILTER (is_old) AS old, any_value(figures) FILTER (NOT is_old) AS candidate,
           CASE WHEN candidate IS NULL THEN 'kept' WHEN old IS NULL THEN 'added'
                WHEN candidate['n_videos'] < old['n_videos'] THEN 'held' ELSE 'replaced' END AS action
    FROM slices
    GROUP BY region, snapshot_date
)
SELECT region, snapshot_date, action, unnest(if(action IN ('kept', 'held'), old, candidate)),
       coalesce(old.n_rows, 0) AS previous_rows, coalesce(old.total_views, 0) AS previous_views
FROM decided
