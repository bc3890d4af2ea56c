-- uses: responses, chart_items
WITH RECURSIVE attempts AS (
    SELECT *, count(page) OVER (
        PARTITION BY run_id, region_code, page_token ORDER BY fetched_at, page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_usable_before
    FROM responses
), requests AS (
    SELECT run_id, region_code, page_token, count(*) - count(page) AS n_failed,
           max(page_id) FILTER (page IS NOT NULL) AS page_id, max(next_token) AS next_token
    FROM attempts
    WHERE n_usable_before = 0
    GROUP BY ALL
), sent AS (
    SELECT run_id, unnest(['US', 'CA', 'IN']) AS region_code, NULL::VARCHAR AS token, []::VARCHAR[] AS tokens
    FROM (SELECT DISTINCT run_id FROM chart_pages)
    UNION ALL
    SELECT s.run_id, s.region_code, next_token, list_append(tokens, next_token)
    FROM sent s
    JOIN requests r ON (r.run_id, r.region_code) = (s.run_id, s.region_code)
                   AND page_token IS NOT DISTINCT FROM token
    WHERE next_token IS NOT NULL AND NOT list_contains(tokens, next_token)
), answered AS (
    SELECT s.*, n_failed, page_id, next_token
    FROM sent s
    LEFT JOIN requests r ON (r.run_id, r.region_code) = (s.run_id, s.region_code)
                        AND page_token IS NOT DISTINCT FROM token
), charts AS (
    SELECT run_id, region_code,
           CASE WHEN count(page_id) < count(*) THEN 'waiting'
                WHEN count(next_token) < count(*) THEN 'complete' ELSE 'loop' END AS outcome,
           max(token) FILTER (page_id IS NULL) AS resume_token,
           count(page_id) AS n_pages, coalesce(sum(n_failed), 0)::BIGINT AS n_failed
    FROM answered
    GROUP BY run_id, region_code
), counts AS (
    SELECT run_id, region_code, count(*) AS n_rows,
           count(DISTINCT translate(item ->> '$.id', chr(10) || '"', '')) AS n_videos
    FROM chart_items SEMI JOIN answered USING (page_id)
    WHERE json_type(item, '$.statistics') = 'OBJECT'
      AND json_type(item, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY ALL
)
SELECT charts.*,
       CASE WHEN outcome <> 'waiting' THEN coalesce(n_rows, 0) END AS n_rows,
       CASE WHEN outcome <> 'waiting' THEN coalesce(n_videos, 0) END AS n_videos
FROM charts LEFT JOIN counts USING (run_id, region_code)
