-- uses: notified
SELECT *, 's3://' || bucket_name || '/' || object_key AS object_uri,
       if(object_uri IS NULL, 'missing_field', 'ok') AS status
FROM notified
UNION ALL BY NAME
SELECT message_id, received_at,
       if(json_type(try_cast(body AS JSON)) = 'OBJECT', 'no_records', 'unreadable') AS status
FROM arrival_events
WHERE coalesce(len(json_extract(try_cast(body AS JSON), '$.Records[*]')), 0) = 0
