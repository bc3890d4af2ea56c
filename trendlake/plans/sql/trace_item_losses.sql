-- uses: chart_items, document_items
SELECT region_code,
       CASE WHEN region_code NOT IN ('US', 'CA', 'IN') THEN 'region_not_extracted'
            WHEN (item ->> '$.id') IS NULL THEN 'no_id'
            WHEN coalesce(json_type(item, '$.statistics'), 'NULL') = 'NULL' THEN 'no_statistics'
            WHEN lower(region_code) NOT IN ('ca', 'gb', 'us') THEN 'region_not_cleansed'
            WHEN try_cast(regexp_extract(item ->> '$.snippet.categoryId',
                                         '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT)
                 IN (SELECT integer_id FROM document_items
                     WHERE starts_with(object_key, 'categories/') AND string_title IS NOT NULL)
                THEN 'loaded'
            ELSE 'unknown_category' END AS outcome,
       count(*) AS n_items,
       count(*) FILTER (json_exists(item, '$.statistics.likeCount')
                        AND NOT json_exists(item, '$.statistics.dislikeCount')) AS n_likes_zeroed
FROM chart_items
GROUP BY region_code, outcome
