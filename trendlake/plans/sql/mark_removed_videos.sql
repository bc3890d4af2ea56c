-- uses: chart_items
WITH sightings AS (
    SELECT translate(item ->> '$.id', chr(10) || '"', '') AS video_id, fetched_at,
           max(fetched_at) FILTER (json_type(item, '$.statistics') <> 'NULL')
               OVER (PARTITION BY video_id) AS last_live
    FROM chart_items
    WHERE json_type(item, '$.id') = 'VARCHAR'
), verdicts AS (
    SELECT video_id, min(fetched_at) FILTER (last_live IS NULL OR fetched_at > last_live) AS removed_since,
           removed_since IS NOT NULL AS is_removed
    FROM sightings
    GROUP BY video_id
)
SELECT region, trending_date, video_id, views, loaded_at,
       coalesce(is_removed, video_error_or_removed) AS video_error_or_removed, removed_since
FROM video_statistics LEFT JOIN verdicts USING (video_id)
