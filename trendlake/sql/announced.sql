-- uses: notified
-- The records that announce an object in the landing bucket.
SELECT * FROM notified WHERE bucket_name = 'chart-landing' AND object_key IS NOT NULL
