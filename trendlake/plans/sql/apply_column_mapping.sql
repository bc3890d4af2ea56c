-- uses: typed_raw
SELECT video_id, region AS region_code, channel_title AS channel_name,
       NULL::VARCHAR AS channel_id, views AS view_count, likes AS like_count,
       ratings_disabled AS ratings_off
FROM typed_raw
