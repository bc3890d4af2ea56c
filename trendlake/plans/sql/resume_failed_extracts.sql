-- uses: responses
WITH wanted AS (
    SELECT run_id, unnest(['US', 'CA', 'IN', region_code]) AS region_code,
           NULL::VARCHAR AS page_token
    FROM responses
    UNION
    SELECT run_id, region_code, next_token FROM responses WHERE next_token IS NOT NULL
)
SELECT w.run_id, w.region_code, w.page_token,
       count(page_id) AS n_attempts,
       first(http_status ORDER BY fetched_at DESC, page_id DESC) AS last_status,
       CASE WHEN n_attempts = 0 THEN 'not_recorded'
            WHEN last_status = 429 THEN 'rate_limited'
            WHEN last_status = 200 THEN 'unreadable'
            ELSE 'failed' END AS reason
FROM wanted w
LEFT JOIN responses r ON r.run_id = w.run_id AND r.region_code = w.region_code
                     AND r.page_token IS NOT DISTINCT FROM w.page_token
GROUP BY w.run_id, w.region_code, w.page_token
HAVING count(page) = 0
