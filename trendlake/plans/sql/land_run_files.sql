-- uses: responses, chart_items
WITH runs AS (
    SELECT run_id, region_code, lower(region_code) AS region, max(fetched_at) AS run_at,
           'region=' || region || '/' || strftime(run_at, '%y%m%d%H%M%S') || '_' || region_code || '_videos' AS stem,
           count(*) - count(page) AS n_failed
    FROM responses
    WHERE region_code IN ('US', 'CA', 'IN')
    GROUP BY run_id, region_code
), counts AS (
    SELECT run_id, region_code, count(*) AS n_rows,
           count(DISTINCT translate(item ->> '$.id', chr(10) || '"', '')) AS n_videos
    FROM chart_items
    WHERE json_type(item, '$.statistics') = 'OBJECT'
      AND json_type(item, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY ALL
)
SELECT run_id, region, run_at,
       stem || if(run_id = min(run_id) OVER (PARTITION BY stem), '', '_' || run_id) || '.csv' AS object_key,
       n_failed, coalesce(n_rows, 0) AS n_rows, coalesce(n_videos, 0) AS n_videos
FROM runs LEFT JOIN counts USING (run_id, region_code)
