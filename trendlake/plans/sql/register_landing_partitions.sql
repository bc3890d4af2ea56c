SELECT region, count(*) AS n_files, sum(strlen(csv_text))::BIGINT AS n_bytes,
       min(run_at) AS first_run_at, max(run_at) AS last_run_at,
       count(*) FILTER (landed_at > run_at + INTERVAL 1 HOUR) AS n_late_files,
       max(landed_at) AS last_landed_at
FROM (
    SELECT *, regexp_extract(object_key, '^region=([^/]+)/', 1) AS region,
           try_strptime('20' || regexp_extract(object_key, '/(\d{12})_[^/]*$', 1),
                        '%Y%m%d%H%M%S') AS run_at
    FROM landing_files)
WHERE region <> ''
GROUP BY region
