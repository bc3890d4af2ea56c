-- What write_manifest returns beside the number and size of the files.
SELECT region, count(*) AS n_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM video_statistics
GROUP BY region
