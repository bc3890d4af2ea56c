-- uses: snapshots
WITH states AS (
    SELECT video_id, snapshot_date, title, channel_title, category_id
    FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY video_id, snapshot_date
        ORDER BY loaded_at DESC, title DESC NULLS LAST, channel_title DESC NULLS LAST,
                 category_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    WINDOW by_date AS (PARTITION BY video_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER by_date = 1
         OR title IS DISTINCT FROM lag(title) OVER by_date
         OR channel_title IS DISTINCT FROM lag(channel_title) OVER by_date
         OR category_id IS DISTINCT FROM lag(category_id) OVER by_date
)
SELECT video_id, (row_number() OVER by_date)::INT AS version_no, title, channel_title,
       category_id, snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY video_id ORDER BY snapshot_date)
