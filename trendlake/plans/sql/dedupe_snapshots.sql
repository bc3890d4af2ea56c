-- uses: snapshots
SELECT region, snapshot_date, video_id, title, category_id, views, likes, dislikes,
       comment_count, loaded_at,
       count(*) OVER (PARTITION BY region, snapshot_date, video_id) AS n_rows
FROM snapshots
QUALIFY row_number() OVER (
    PARTITION BY region, snapshot_date, video_id
    ORDER BY loaded_at DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
             dislikes DESC NULLS LAST, comment_count DESC NULLS LAST,
             category_id DESC NULLS LAST, title DESC NULLS LAST) = 1
