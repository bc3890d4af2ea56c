-- uses: announced
SELECT object_key,
       CASE WHEN n_messages IS NULL THEN 'unannounced'
            WHEN landed_at IS NULL THEN 'missing_object'
            ELSE 'matched' END AS status,
       landed_at, coalesce(n_messages, 0) AS n_messages, first_received_at
FROM (
    SELECT object_key, min(landed_at) AS landed_at
    FROM (SELECT object_key, landed_at FROM landing_files
          UNION ALL SELECT object_key, landed_at FROM dimension_docs)
    GROUP BY object_key)
FULL JOIN (
    SELECT object_key, count(DISTINCT message_id) AS n_messages,
           min(received_at) AS first_received_at
    FROM announced
    GROUP BY object_key) USING (object_key)
