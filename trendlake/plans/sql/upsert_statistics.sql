-- uses: history, typed_raw
SELECT region, snapshot_date, video_id, title, views, likes, loaded_at,
       CASE WHEN is_existing THEN 'kept'
            WHEN bool_or(is_existing) OVER (PARTITION BY region, snapshot_date, video_id)
                THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (
    SELECT region, snapshot_date, video_id, title, views, likes, loaded_at, true AS is_existing
    FROM history
    UNION ALL
    SELECT region, snapshot_date, video_id, title, views, likes, landed_at, false
    FROM typed_raw
    WHERE region IN ('ca', 'gb', 'us'))
WHERE video_id <> '' AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, snapshot_date, video_id
    ORDER BY loaded_at DESC, is_existing DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
             title DESC NULLS LAST) = 1
