-- uses: snapshots
WITH lives AS (
    SELECT video_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(DISTINCT snapshot_date) AS n_days, count(DISTINCT region) AS n_regions,
           first(region ORDER BY snapshot_date, region) AS first_region,
           max(views) AS peak_views,
           first(snapshot_date ORDER BY views DESC, snapshot_date) FILTER (views IS NOT NULL)
               AS peak_date
    FROM snapshots
    GROUP BY video_id
), latest AS (
    SELECT video_id, title, channel_title, category_id
    FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY snapshot_date DESC, loaded_at DESC, title DESC NULLS LAST,
                 channel_title DESC NULLS LAST, category_id DESC NULLS LAST) = 1
)
SELECT * FROM lives JOIN latest USING (video_id)
