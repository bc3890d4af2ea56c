-- The cleansed history with its typed day and publish time.
SELECT *,
       CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS snapshot_date,
       CASE WHEN regexp_full_match(publish_time,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
            THEN try_cast(rtrim(publish_time, 'Z') AS TIMESTAMP) END AS published_at
FROM video_statistics
