"""Video-level dashboard tables.

Each video is reduced to one row per day before any window function is applied. This bounds window
partitions by the number of calendar days, even if one skewed video makes up a third of the table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.operators.ranking import deduplicate_by_max, top_n_per_group
from trendlake.session import materialize
from trendlake.snapshots import distinct_snapshot_keys, filter_video_snapshots
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake

METADATA_COLUMNS = ("title", "channel_title", "category_id")


def get_top_videos(statistics_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` videos per region by peak views, breaking ties by ascending video ID."""
    views_df = statistics_df.select(
        "region", "video_id", "title", "channel_title", "views"
    ).dropna(subset=["video_id", "views"])
    peaks_df = deduplicate_by_max(
        views_df, ["region", "video_id"], ["views", "title", "channel_title"]
    )
    return top_n_per_group(
        peaks_df, ["region"], [F.desc("views"), F.asc("video_id")], n
    ).select(
        "region",
        "place",
        "video_id",
        "title",
        "channel_title",
        F.col("views").alias("peak_views"),
    )


def top_videos_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Report the videos with the highest peak views in each region."""
    return get_top_videos(read_input(spark, data_dir, "video_statistics"), n)


def compute_view_gains(statistics_df: DataFrame) -> DataFrame:
    """Compute views gained per region, video and day since the previous day with a positive count."""
    daily_views_df = (
        filter_video_snapshots(statistics_df.filter(F.col("views") > 0))
        .groupBy("region", "video_id", "snapshot_date")
        .agg(F.max("views").alias("views"))
    )
    date_window = Window.partitionBy("region", "video_id").orderBy("snapshot_date")
    gains_df = daily_views_df.select(
        "*",
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        (F.col("views") - F.lag("views").over(date_window)).alias("view_gain"),
    )
    gain_per_day = F.col("view_gain") / F.datediff("snapshot_date", "previous_date")
    return gains_df.withColumn("gain_per_day", gain_per_day)


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts into the views each video gained between snapshots."""
    return compute_view_gains(read_input(spark, data_dir, "video_statistics"))


def find_trending_streaks(statistics_df: DataFrame) -> DataFrame:
    """Find streaks per region and video, counting only days on which the region has a snapshot."""
    date_window = Window.partitionBy("region").orderBy("snapshot_date")
    calendar_df = materialize(
        filter_video_snapshots(statistics_df)
        .select("region", "snapshot_date")
        .distinct()
        .select(
            "*",
            F.row_number().over(date_window).alias("snapshot_no"),
            F.lead("snapshot_date").over(date_window).isNull().alias("is_last"),
        )
    )
    # Gaps and islands: the region's snapshot number minus the video's row number is constant in a streak.
    video_window = Window.partitionBy("region", "video_id")
    n_missed = F.col("snapshot_no") - F.row_number().over(
        video_window.orderBy("snapshot_date")
    )
    streaks_df = (
        distinct_snapshot_keys(statistics_df)
        .join(calendar_df, ["region", "snapshot_date"])
        .withColumn("n_missed", n_missed)
        .groupBy("region", "video_id", "n_missed")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("n_snapshots"),
            F.bool_or("is_last").alias("still_running"),
        )
    )
    streak_no = F.row_number().over(video_window.orderBy("start_date"))
    return streaks_df.select(
        "region", "video_id", streak_no.alias("streak_no"), *streaks_df.columns[3:]
    )


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video's streaks of consecutive snapshots on a region's chart, including re-entries."""
    return find_trending_streaks(read_input(spark, data_dir, "video_statistics"))


def summarize_video_lifecycles(statistics_df: DataFrame) -> DataFrame:
    """Summarize each video's trending dates and regions, peak views and latest metadata."""
    snapshot_date = F.col("snapshot_date")
    earliest = F.min(F.struct(snapshot_date, "region"))
    latest = F.max(F.struct(snapshot_date, "loaded_at", *METADATA_COLUMNS))
    peak = F.max(
        F.when(
            F.col("views").isNotNull(),
            F.struct("views", -F.unix_date(snapshot_date), snapshot_date),
        )
    )
    # collect_set avoids two extra shuffles, and the sets are bounded by the number of days and regions.
    return (
        filter_video_snapshots(statistics_df)
        .groupBy("video_id")
        .agg(
            earliest["snapshot_date"].alias("first_date"),
            latest["snapshot_date"].alias("last_date"),
            F.size(F.collect_set(snapshot_date)).cast("bigint").alias("n_days"),
            F.size(F.collect_set("region")).cast("bigint").alias("n_regions"),
            earliest["region"].alias("first_region"),
            peak["views"].alias("peak_views"),
            peak["snapshot_date"].alias("peak_date"),
            *(latest[name].alias(name) for name in METADATA_COLUMNS),
        )
    )


def video_lifecycle(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the video dimension table, with one row per video summarizing its chart history."""
    videos_df = summarize_video_lifecycles(
        read_input(spark, data_dir, "video_statistics")
    )
    return (lake or Lake.scratch(spark)).table("videos").write(videos_df, "overwrite")


def build_metadata_versions(statistics_df: DataFrame) -> DataFrame:
    """Return one row per video and date range with an unchanged title, channel and category."""
    metadata_df = filter_video_snapshots(statistics_df).select(
        "video_id", "snapshot_date", "loaded_at", *METADATA_COLUMNS
    )
    daily_df = deduplicate_by_max(
        metadata_df, ["video_id", "snapshot_date"], ["loaded_at", *METADATA_COLUMNS]
    )
    date_window = Window.partitionBy("video_id").orderBy("snapshot_date")
    metadata = F.struct(*METADATA_COLUMNS)
    flagged_df = daily_df.withColumn(
        "is_change", ~metadata.eqNullSafe(F.lag(metadata).over(date_window))
    )
    return flagged_df.filter("is_change").select(
        "video_id",
        F.row_number().over(date_window).alias("version_no"),
        *METADATA_COLUMNS,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(date_window).alias("valid_to"),
    )


def video_metadata_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the history of each video's title, channel name and category as an SCD Type 2 table."""
    versions_df = build_metadata_versions(
        read_input(spark, data_dir, "video_statistics")
    )
    return (
        (lake or Lake.scratch(spark))
        .table("video_versions")
        .write(versions_df, "overwrite")
    )
