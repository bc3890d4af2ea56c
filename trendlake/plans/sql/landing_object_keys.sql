-- uses: extracted
SELECT run_id, region_code, run_at,
       'region=' || lower(region_code) || '/' || strftime(run_at, '%y%m%d%H%M%S') || '_'
           || region_code || '_videos.csv' AS object_key,
       coalesce(n_rows, 0) AS n_rows
FROM (SELECT run_id, region_code, max(fetched_at) AS run_at FROM chart_pages GROUP BY ALL)
LEFT JOIN (SELECT run_id, region_code, count(*) AS n_rows FROM extracted GROUP BY ALL)
    USING (run_id, region_code)
