WITH RECURSIVE named AS (
    SELECT DISTINCT video_id, channel_title
    FROM video_statistics
    WHERE video_id <> '' AND channel_title <> ''
), links AS (
    SELECT DISTINCT a.channel_title AS a, b.channel_title AS b
    FROM named a JOIN named b USING (video_id)
), reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
), keyed AS (
    SELECT a AS channel_title, min(b) AS channel_key FROM reachable GROUP BY a
), channels AS (
    SELECT channel_key, count(DISTINCT channel_title) AS n_titles,
           count(DISTINCT video_id) AS n_videos
    FROM keyed JOIN named USING (channel_title)
    GROUP BY channel_key
)
SELECT channel_title, channel_key, n_titles, n_videos FROM keyed JOIN channels USING (channel_key)
