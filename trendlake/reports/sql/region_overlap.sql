-- uses: snapshots
WITH debuts AS (
    SELECT region, video_id, min(snapshot_date) AS day FROM snapshots GROUP BY ALL
), sizes AS (
    SELECT region, count(*) AS n FROM debuts GROUP BY region
), lags AS (
    SELECT a.region AS region_a, b.region AS region_b, b.day - a.day AS days
    FROM debuts a JOIN debuts b USING (video_id)
)
SELECT a.region AS region_a, b.region AS region_b, a.n AS n_a, b.n AS n_b,
       count(days) AS n_shared, count(days) / (a.n + b.n - count(days)) AS jaccard,
       count(*) FILTER (days > 0) AS n_a_first, count(*) FILTER (days < 0) AS n_b_first,
       avg(days) AS mean_lag_days
FROM sizes a
JOIN sizes b ON a.region < b.region
LEFT JOIN lags ON lags.region_a = a.region AND lags.region_b = b.region
GROUP BY a.region, b.region, a.n, b.n
