-- uses: snapshots
-- What predict_days_on_chart returns beside its prediction.
SELECT region, video_id, first_date, if(first_date < '2024-01-20', 'train', 'test') AS data_split,
       count(DISTINCT snapshot_date)::INT AS actual_days
FROM (
    SELECT *, min(snapshot_date) OVER (PARTITION BY region, video_id) AS first_date,
           max(snapshot_date) OVER () AS last_date
    FROM snapshots)
WHERE first_date + 13 <= last_date AND snapshot_date <= first_date + 13
GROUP BY region, video_id, first_date
