WITH texts AS (
    SELECT region, column_name, text,
           if(column_name SIMILAR TO '.*_(disabled|removed)', 'boolean', 'bigint') AS target_type
    FROM raw_statistics
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        category_id, views, likes, dislikes, comment_count,
        comments_disabled, ratings_disabled, video_error_or_removed))
), outcomes AS (
    SELECT region, column_name, target_type, text, count(*) AS n,
           CASE WHEN regexp_full_match(coalesce(text, ''), '[\s\v]*') THEN 'blank'
                WHEN target_type = 'boolean'
                     AND regexp_full_match(lower(text), '[\s\v]*(true|false)[\s\v]*')
                    THEN 'converted'
                WHEN target_type = 'bigint' AND try_cast(
                         regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) IS NOT NULL
                    THEN 'converted'
                ELSE 'failed' END AS outcome
    FROM texts
    GROUP BY region, column_name, target_type, text
)
SELECT region, column_name, target_type,
       sum(if(outcome = 'blank', n, 0))::BIGINT AS n_blank,
       sum(if(outcome = 'converted', n, 0))::BIGINT AS n_converted,
       sum(if(outcome = 'failed', n, 0))::BIGINT AS n_failed,
       first(text ORDER BY n DESC, text) FILTER (outcome = 'failed') AS commonest_failure
FROM outcomes
GROUP BY region, column_name, target_type
