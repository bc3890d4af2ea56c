-- uses: history
SELECT region, video_id, trending_date, publish_time, snapshot_date, published_at,
       (snapshot_date - published_at::DATE)::INT AS age_days
FROM history
