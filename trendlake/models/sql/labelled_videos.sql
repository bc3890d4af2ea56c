-- What predict_missing_category returns beside its prediction.
SELECT video_id,
       first(category_id ORDER BY n DESC, category_id) FILTER (category_id IS NOT NULL) AS known_category,
       CASE WHEN known_category IS NULL THEN 'unlabeled'
            WHEN min(loaded_at) < '2024-02-01' THEN 'train'
            ELSE 'test' END AS data_split
FROM (
    SELECT video_id, category_id, count(*) AS n, min(loaded_at) AS loaded_at
    FROM video_statistics
    WHERE video_id IS NOT NULL
    GROUP BY video_id, category_id)
GROUP BY video_id
