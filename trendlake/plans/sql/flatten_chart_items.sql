-- uses: chart_items
SELECT page_id, item_no,
       json_value(item, '$.id') ->> '$' AS id,
       json_value(item, '$.snippet.channelId') ->> '$' AS snippet_channelid,
       json_value(item, '$.snippet.title') ->> '$' AS snippet_title,
       json_value(item, '$.snippet.thumbnails.high.url') ->> '$' AS snippet_thumbnails_high_url,
       json_value(item, '$.snippet.thumbnails.default.width') ->> '$'
           AS snippet_thumbnails_default_width,
       json_value(item, '$.snippet.live.window.minutes') ->> '$' AS snippet_live_window_minutes,
       json_value(item, '$.statistics.likeCount') ->> '$' AS statistics_likecount,
       CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
            THEN json_array_length(item, '$.snippet.tags')::INT END AS n_tags
FROM chart_items
WHERE json_type(item) = 'OBJECT'
