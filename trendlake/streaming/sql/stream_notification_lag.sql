-- uses: announced
SELECT f.object_key, landed_at, count(received_at) > 0 AS on_time,
       min(received_at) AS first_received_at,
       (epoch_us(min(received_at)) - epoch_us(landed_at)) // 1000000 AS lag_seconds
FROM landing_files f
LEFT JOIN announced a ON a.object_key = f.object_key
                     AND received_at BETWEEN landed_at AND landed_at + INTERVAL 1 HOUR
GROUP BY f.object_key, landed_at
