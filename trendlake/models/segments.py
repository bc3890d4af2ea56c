"""Cluster videos by audience engagement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.kmeans import fit_cluster_column
from trendlake.session import materialize
from trendlake.sources.inputs import read_input

# Maps each score column to its source count column.
SCORES = {
    "like_score": "likes",
    "dislike_score": "dislikes",
    "comment_score": "comment_count",
}


def reaction_scores(statistics: DataFrame) -> DataFrame:
    """Compute log engagement rates per view for each video with ratings and comments enabled."""
    is_complete = (
        F.col("video_id").isNotNull()
        & (F.col("views") > 0)
        & ~F.col("ratings_disabled")
        & ~F.col("comments_disabled")
    )
    for count_col in SCORES.values():
        is_complete &= F.col(count_col) >= 0
    scores = (
        F.log((F.max(count_col) + 1.0) / F.max("views")).alias(score_col)
        for score_col, count_col in SCORES.items()
    )
    return statistics.filter(is_complete).groupBy("video_id").agg(*scores)


def segment_videos(statistics: DataFrame, n_segments: int) -> DataFrame:
    """Return each video's scores and `segment_no`, where 1 is the largest segment."""
    scores_df = materialize(reaction_scores(statistics))
    return scores_df.withColumn(
        "segment_no",
        fit_cluster_column(scores_df, "video_id", list(SCORES), n_segments),
    )


def segment_videos_by_engagement(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Cluster videos into engagement segments by their like, dislike and comment rates."""
    return segment_videos(read_input(spark, data_dir, "video_statistics"), n_segments)
