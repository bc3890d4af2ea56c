"""Dashboard tables by tag.

A video repeats its tag list in every snapshot, so rows are deduplicated before tags are exploded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import week_start
from trendlake.functions.text import split_tags
from trendlake.operators.pairs import BLOCK_SIZE, frequent_pairs
from trendlake.operators.ranking import top_n_per_group
from trendlake.session import materialize
from trendlake.snapshots import total, filter_video_snapshots
from trendlake.sources.inputs import read_input


def _filter_tagged_rows(statistics: DataFrame) -> DataFrame:
    return statistics.dropna(subset=["video_id", "tags"])


def _explode_tags(df: DataFrame) -> DataFrame:
    return df.withColumn("tag", F.explode(split_tags(F.col("tags")))).drop("tags")


def compute_tag_reach(statistics: DataFrame) -> DataFrame:
    """Count distinct videos, regions and channels per tag, and sum those videos' peak views."""
    tag_lists = (
        _filter_tagged_rows(statistics)
        .groupBy("video_id", "region", "channel_title", "tags")
        .agg(F.max("views").alias("views"))
    )
    entity_cols = ("video_id", "region", "channel_title")
    per_entity = (
        _explode_tags(tag_lists)
        .groupingSets([["tag", name] for name in entity_cols], "tag", *entity_cols)
        .agg(F.when(F.grouping("video_id") == 0, F.max("views")).alias("peak"))
    )
    return per_entity.groupBy("tag").agg(
        F.count("video_id").alias("n_videos"),
        F.count("region").alias("n_regions"),
        F.count("channel_title").alias("n_channels"),
        total("peak").alias("total_peak_views"),
    )


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how widely each tag is used and the total peak views of its videos."""
    return compute_tag_reach(read_input(spark, data_dir, "video_statistics"))


def compute_tag_associations(
    statistics: DataFrame, min_videos: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the tag pairs that co-occur in at least `min_videos` videos, with their lift."""
    tag_lists = _filter_tagged_rows(statistics).select("video_id", "tags").distinct()
    basket_items = materialize(
        _explode_tags(tag_lists).toDF("basket", "item").distinct()
    )
    n_both, n_a, n_b = (F.col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return (
        frequent_pairs(basket_items, min_videos, block_size)
        .withColumnsRenamed({"a": "tag_a", "b": "tag_b"})
        .withColumn("lift", n_both * F.col("n_baskets") / (n_a * n_b))
        .drop("n_baskets")
    )


def tag_pairs(spark: SparkSession, data_dir: str, min_videos: int = 5) -> DataFrame:
    """Find co-occurring tags and measure their lift over chance."""
    return compute_tag_associations(
        read_input(spark, data_dir, "video_statistics"), min_videos
    )


def find_weekly_rising_tags(statistics: DataFrame, n: int) -> DataFrame:
    """Return each week's top `n` tags by gain in videos, skipping weeks with no prior-week data."""
    tag_lists = (
        filter_video_snapshots(statistics)
        .select(
            week_start(F.col("snapshot_date")).alias("week_start"), "video_id", "tags"
        )
        .distinct()
    )
    # Prepend a null sentinel tag to every list, to identify the weeks that have data.
    tags = F.concat(
        F.array(F.lit(None)), F.coalesce(split_tags(F.col("tags")), F.array())
    )
    weekly_counts = materialize(
        tag_lists.select("week_start", "video_id", F.explode(tags).alias("tag"))
        .groupBy("week_start", "tag")
        .agg(F.count_distinct("video_id").alias("n_videos"))
    )
    eligible_weeks = weekly_counts.filter(F.col("tag").isNull()).select(
        F.date_add("week_start", 7).alias("week_start")
    )

    prior_week_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.filter(F.col("tag").isNotNull())
        .withColumn(
            "previous_videos",
            F.coalesce(F.sum("n_videos").over(prior_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("n_videos") - F.col("previous_videos"))
        .filter(F.col("gain") > 0)
    )
    return (
        top_n_per_group(gains, ["week_start"], [F.desc("gain"), F.asc("tag")], n)
        .join(eligible_weeks, "week_start", "semi")
        .select("week_start", "place", "tag", "n_videos", "previous_videos", "gain")
    )


def rising_tags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the tags with the largest week-over-week gain in trending videos."""
    return find_weekly_rising_tags(read_input(spark, data_dir, "video_statistics"), n)
