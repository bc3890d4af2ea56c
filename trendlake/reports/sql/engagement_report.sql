SELECT region, category_id, count(*) AS n_rows,
       sum(likes) FILTER (is_rated) / sum(views) FILTER (is_rated) AS like_rate,
       sum(dislikes) FILTER (is_rated) / nullif(sum(likes + dislikes) FILTER (is_rated), 0)
           AS dislike_share,
       sum(comment_count) FILTER (is_commented) / sum(views) FILTER (is_commented)
           AS comment_rate,
       count(*) FILTER (ratings_disabled) / nullif(count(ratings_disabled), 0)
           AS ratings_off_share,
       count(*) FILTER (comments_disabled) / nullif(count(comments_disabled), 0)
           AS comments_off_share
FROM (
    SELECT *, NOT ratings_disabled AND likes >= 0 AND dislikes >= 0 AS is_rated,
           NOT comments_disabled AND comment_count >= 0 AS is_commented
    FROM video_statistics
    WHERE views > 0)
GROUP BY region, category_id
