-- uses: responses
SELECT region_code, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (page IS NULL) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       n_rate_limited > 0 OR 5 * n_failed >= n_responses AS alert
FROM responses
GROUP BY region_code, hour_start
