-- uses: history
WITH loaded AS (
    SELECT region, snapshot_date, count(*) AS n
    FROM history WHERE snapshot_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT region, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE
               AS snapshot_date
    FROM (SELECT DISTINCT region, min(snapshot_date) OVER () AS first_date,
                 max(snapshot_date) OVER () AS last_date
          FROM loaded)
), compared AS (
    SELECT region, snapshot_date, coalesce(n, 0) AS n_rows,
           median(coalesce(n, 0)) OVER (PARTITION BY region ORDER BY snapshot_date
                                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM calendar LEFT JOIN loaded USING (region, snapshot_date)
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing'
               WHEN coalesce(usual_rows, 0) = 0 THEN 'ok'
               WHEN n_rows < usual_rows / 2 THEN 'low'
               WHEN n_rows > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
