-- What segment_videos_by_engagement returns beside the segment.
SELECT video_id,
       ln((max(likes) + 1) / max(views)) AS like_score,
       ln((max(dislikes) + 1) / max(views)) AS dislike_score,
       ln((max(comment_count) + 1) / max(views)) AS comment_score
FROM video_statistics
WHERE video_id IS NOT NULL AND views > 0 AND likes >= 0 AND dislikes >= 0 AND comment_count >= 0
  AND NOT ratings_disabled AND NOT comments_disabled
GROUP BY video_id
