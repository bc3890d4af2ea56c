-- uses: history
-- The rows that have a real day and name a video.
SELECT * FROM history WHERE snapshot_date IS NOT NULL AND video_id IS NOT NULL
