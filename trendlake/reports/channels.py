"""Dashboard tables by channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.components import connected_components
from trendlake.operators.joins import join_lookup
from trendlake.operators.ranking import with_rank
from trendlake.session import materialize
from trendlake.sources.inputs import read_input


def rank_channels(statistics: DataFrame) -> DataFrame:
    """Rank channel titles by the sum of their videos' peak views, and add reach metrics."""
    valid_rows = statistics.filter(
        F.col("video_id").isNotNull() & (F.col("channel_title") != "")
    )
    # Grouping sets produce each channel's per-video and per-region rows in a single pass.
    is_video = F.grouping("video_id") == 0
    per_entity = valid_rows.groupingSets(
        [["channel_title", "video_id"], ["channel_title", "region"]],
        "channel_title",
        "video_id",
        "region",
    ).agg(
        F.when(is_video, F.coalesce(F.max("views"), F.lit(0))).alias("peak"),
        F.when(is_video, F.count("*")).alias("n_rows"),
    )
    # Bitwise NOT reverses the sort order of peaks and, unlike negation, cannot overflow.
    top_video = F.min(
        F.when(F.col("peak").isNotNull(), F.struct(F.bitwise_not("peak"), "video_id"))
    )
    channel_totals = materialize(
        per_entity.groupBy("channel_title").agg(
            F.sum("peak").alias("total_peak_views"),
            F.count("video_id").alias("n_videos"),
            F.count("region").alias("n_regions"),
            F.sum("n_rows").alias("n_rows"),
            top_video["video_id"].alias("top_video_id"),
        )
    )
    total_rows = channel_totals.agg(F.sum("n_rows")).scalar()
    return with_rank(channel_totals, "total_peak_views", "place").select(
        "channel_title",
        "place",
        "total_peak_views",
        "n_videos",
        "n_regions",
        "n_rows",
        (F.col("n_rows") / total_rows).alias("row_share"),
        "top_video_id",
    )


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by the total peak views of their trending videos."""
    return rank_channels(read_input(spark, data_dir, "video_statistics"))


def find_linked_channels(statistics: DataFrame) -> DataFrame:
    """Group channel titles into connected components linked by shared videos.

    Each title gets its component's minimum title as `channel_key`, plus its title and video counts.
    """
    valid_rows = statistics.filter(
        (F.col("video_id") != "") & (F.col("channel_title") != "")
    )
    video_channels = materialize(
        valid_rows.select("video_id", "channel_title").distinct()
    )
    # Linking a video's channel titles to their minimum (the anchor) connects them without generating
    # all pairs. It also ensures that each video is counted under exactly one title.
    anchors = video_channels.groupBy("video_id").agg(
        F.min("channel_title").alias("anchor")
    )
    with_anchors = join_lookup(video_channels, anchors, ["video_id"])
    edges = materialize(with_anchors.groupBy("channel_title", "anchor").count())
    components = connected_components(edges, "channel_title", "anchor")

    anchor_video_count = F.when(
        F.col("channel_title") == F.col("anchor"), F.col("count")
    ).otherwise(0)
    titles = (
        edges.groupBy("channel_title")
        .agg(F.sum(anchor_video_count).alias("n_own_videos"))
        .join(
            components.withColumnRenamed("node", "channel_title"),
            "channel_title",
            "left",
        )
        .withColumn("channel_key", F.coalesce("component", "channel_title"))
    )
    channel_totals = titles.groupBy("channel_key").agg(
        F.count("*").alias("n_titles"), F.sum("n_own_videos").alias("n_videos")
    )
    return join_lookup(titles, channel_totals, ["channel_key"]).select(
        "channel_title", "channel_key", "n_titles", "n_videos"
    )


def link_renamed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve channel identity by linking titles that share a video, as the data has no channel id."""
    return find_linked_channels(read_input(spark, data_dir, "video_statistics"))
