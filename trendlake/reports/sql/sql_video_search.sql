-- uses: snapshots, region_names
SELECT region, region_name, video_id, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(DISTINCT snapshot_date) AS n_days,
       max(views) AS peak_views
FROM snapshots LEFT JOIN region_names USING (region)
WHERE snapshot_date BETWEEN DATE '2023-12-15' AND DATE '2024-01-31'
  AND regexp_matches(title, '[lL][iI][vV][eE]')
GROUP BY region, region_name, video_id
