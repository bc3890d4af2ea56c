-- uses: snapshots
WITH shares AS (
    SELECT *, n_slots / sum(n_slots) OVER (PARTITION BY region, week_start) AS slot_share
    FROM (
        SELECT region, date_trunc('week', snapshot_date)::DATE AS week_start, category_id,
               count(DISTINCT (snapshot_date, video_id)) AS n_slots
        FROM snapshots
        GROUP BY ALL)
)
SELECT *, (SELECT sum(if(b.category_id IS NOT DISTINCT FROM s.category_id, b.slot_share, 0))
           FROM shares b
           WHERE b.region = s.region AND b.week_start = s.week_start - 7) AS previous_share
FROM shares s
