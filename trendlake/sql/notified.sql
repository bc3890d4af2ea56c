-- Every record of every notification, with its bucket and decoded key.
SELECT message_id, received_at, record_no,
       CASE WHEN json_type(record, '$.s3.bucket.name') = 'VARCHAR'
            THEN record ->> '$.s3.bucket.name' END AS bucket_name,
       CASE WHEN json_type(record, '$.s3.object.key') = 'VARCHAR'
            THEN url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) END AS object_key
FROM (
    SELECT *, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record
    FROM (SELECT *, json_extract(try_cast(body AS JSON), '$.Records[*]') AS records
          FROM arrival_events))
