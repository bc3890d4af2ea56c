-- uses: chart_items
-- The landing columns of every item that has an id and statistics, in all regions.
SELECT page_id, item_no, run_id, region_code, fetched_at, is_object,
       translate(coalesce(COLUMNS(* EXCLUDE (page_id, item_no, run_id, region_code, fetched_at,
                                             is_object)),
                          ''), chr(10) || '"', '')
FROM (
    SELECT page_id, item_no, run_id, region_code, fetched_at,
           json_type(item, '$.statistics') = 'OBJECT' AS is_object,
           item ->> '$.id' AS video_id,
           strftime(fetched_at, '%y.%d.%m') AS trending_date,
           item ->> '$.snippet.title' AS title,
           item ->> '$.snippet.channelTitle' AS channel_title,
           item ->> '$.snippet.categoryId' AS category_id,
           item ->> '$.snippet.publishedAt' AS publish_time,
           CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
                THEN array_to_string(item ->> '$.snippet.tags[*]', '|')
                ELSE '[none]' END AS tags,
           if(has_views, item ->> '$.statistics.viewCount', '0') AS views,
           if(is_rated, item ->> '$.statistics.likeCount', '0') AS likes,
           if(is_rated, item ->> '$.statistics.dislikeCount', '0') AS dislikes,
           if(has_comments, item ->> '$.statistics.commentCount', '0') AS comment_count,
           item ->> '$.snippet.thumbnails.default.url' AS thumbnail_link,
           if(has_comments, 'False', 'True') AS comments_disabled,
           if(is_rated, 'False', 'True') AS ratings_disabled,
           '' AS video_error_or_removed,
           item ->> '$.snippet.description' AS description,
           lower(region_code) AS region
    FROM (
        SELECT *,
               json_exists(item, '$.statistics.viewCount') AS has_views,
               json_exists(item, '$.statistics.commentCount') AS has_comments,
               json_exists(item, '$.statistics.likeCount')
                   AND json_exists(item, '$.statistics.dislikeCount') AS is_rated
        FROM chart_items
        WHERE (item ->> '$.id') IS NOT NULL AND json_type(item, '$.statistics') <> 'NULL'))
