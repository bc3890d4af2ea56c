-- uses: snapshots
SELECT region, video_id, min(snapshot_date) OVER video AS first_date,
       snapshot_date AS last_date, count(DISTINCT snapshot_date) OVER video AS n_days,
       max(views) OVER video AS peak_views, views, likes, title
FROM snapshots
WINDOW video AS (PARTITION BY region, video_id)
QUALIFY row_number() OVER (
    PARTITION BY region, video_id
    ORDER BY snapshot_date DESC, loaded_at DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
             title DESC NULLS LAST) = 1
