"""Dashboard tables by region and category."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_start, parse_publish_time, week_start
from trendlake.plans.cleansing import cleanse
from trendlake.plans.dimensions import with_category_title
from trendlake.plans.extraction import (
    FOR_TYPING,
    filter_pages_by_region,
    build_landing_rows,
)
from trendlake.schemas import CLEANSED_REGIONS
from trendlake.snapshots import (
    SNAPSHOT_KEY,
    filter_dated_rows,
    total,
    filter_video_snapshots,
)
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake

CUBE_DIMENSIONS = ("region", "category_id", "month_start")


def compute_category_totals(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Count snapshots and videos, and sum snapshot views and likes, per region and category title."""
    return (
        with_category_title(statistics, categories, "inner")
        .groupBy("region", "category_title")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("video_id").alias("n_videos"),
            total("views").alias("total_views"),
            total("likes").alias("total_likes"),
        )
    )


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category totals for each region over the cleansed history."""
    return compute_category_totals(
        read_input(spark, data_dir, "video_statistics"),
        read_input(spark, data_dir, "video_categories"),
    )


def category_report_from_pages(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = CLEANSED_REGIONS
) -> DataFrame:
    """Build the category report from raw responses: extract, cleanse and join in one plan."""
    pages = filter_pages_by_region(
        read_documents(spark, data_dir, "chart_pages"),
        [region.upper() for region in regions],
    )
    snapshots = cleanse(build_landing_rows(pages, FOR_TYPING))
    return compute_category_totals(
        snapshots, read_input(spark, data_dir, "video_categories")
    )


def compute_engagement_rates(statistics: DataFrame) -> DataFrame:
    """Compute engagement rates per region and category, each over rows with that feature enabled."""
    has_valid_ratings = (
        ~F.col("ratings_disabled") & (F.col("likes") >= 0) & (F.col("dislikes") >= 0)
    )
    has_valid_comments = ~F.col("comments_disabled") & (F.col("comment_count") >= 0)

    def sum_if(col_name: str, condition: Column) -> Column:
        # Sum as doubles: only the ratios are reported, and the sums could overflow a bigint.
        return F.sum(F.when(condition, F.col(col_name).cast("double")))

    likes = sum_if("likes", has_valid_ratings)
    dislikes = sum_if("dislikes", has_valid_ratings)
    comments = sum_if("comment_count", has_valid_comments)
    return (
        statistics.filter(F.col("views") > 0)
        .groupBy("region", "category_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.try_divide(likes, sum_if("views", has_valid_ratings)).alias("like_rate"),
            F.try_divide(dislikes, likes + dislikes).alias("dislike_share"),
            F.try_divide(comments, sum_if("views", has_valid_comments)).alias(
                "comment_rate"
            ),
            F.avg(F.col("ratings_disabled").cast("int")).alias("ratings_off_share"),
            F.avg(F.col("comments_disabled").cast("int")).alias("comments_off_share"),
        )
    )


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare like, dislike and comment rates, excluding zeros caused by disabled features."""
    return compute_engagement_rates(read_input(spark, data_dir, "video_statistics"))


def compute_weekly_category_shares(statistics: DataFrame) -> DataFrame:
    """Compute chart slots, slot share and the previous week's share per region, week and category."""
    slots = (
        filter_video_snapshots(statistics)
        .select(*SNAPSHOT_KEY, "category_id")
        .distinct()
    )
    weekly_counts = slots.groupBy(
        "region", week_start(F.col("snapshot_date")).alias("week_start"), "category_id"
    ).agg(F.count("*").alias("n_slots"))

    def sum_weekly_slots(weeks_ago: int, *partition_cols: str) -> Column:
        date_window = Window.partitionBy(*partition_cols).orderBy(
            F.unix_date("week_start")
        )
        return F.sum("n_slots").over(
            date_window.rangeBetween(-7 * weeks_ago, -7 * weeks_ago)
        )

    previous_slots = F.coalesce(sum_weekly_slots(1, "region", "category_id"), F.lit(0))
    return weekly_counts.select(
        "*",
        (F.col("n_slots") / sum_weekly_slots(0, "region")).alias("slot_share"),
        (previous_slots / sum_weekly_slots(1, "region")).alias("previous_share"),
    )


def category_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category's share of a region's chart from week to week."""
    return compute_weekly_category_shares(
        read_input(spark, data_dir, "video_statistics")
    )


def compute_days_to_trend(statistics: DataFrame) -> DataFrame:
    """Summarize the days from publication to first chart appearance per region and category."""
    snapshots = filter_video_snapshots(statistics).withColumn(
        "published_on", parse_publish_time(F.col("publish_time")).cast("date")
    )
    first_trending_date = F.min(
        F.when(F.col("published_on").isNotNull(), F.col("snapshot_date"))
    )
    lags = (
        snapshots.groupBy("region", "category_id", "video_id")
        .agg(F.datediff(first_trending_date, F.min("published_on")).alias("lag"))
        .filter(F.col("lag").isNotNull())
    )
    # Exact `percentile` is cheap here: it keeps one count per distinct value, and lags are whole days.
    valid_lag = F.when(F.col("lag") >= 0, F.col("lag"))
    percentiles = F.percentile(valid_lag, [0.5, 0.9])
    return lags.groupBy("region", "category_id").agg(
        F.count("*").alias("n_videos"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        F.max(valid_lag).alias("max_days"),
    )


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long videos take to reach the chart, by region and category."""
    return compute_days_to_trend(read_input(spark, data_dir, "video_statistics"))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set of the cube, with excluded dimensions set to null.

    Unlike `cube`, this preserves the input partitioning.
    """

    def build_cell_key(grouping_set: Sequence[str]) -> Column:
        values = (
            F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
            for name in CUBE_DIMENSIONS
        )
        return F.struct(
            F.lit(",".join(grouping_set) or "all").alias("grouped_by"), *values
        )

    grouping_sets = (
        s
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for s in combinations(CUBE_DIMENSIONS, size)
    )
    other_cols = (name for name in df.columns if name not in CUBE_DIMENSIONS)
    return df.select(
        *other_cols, F.inline(F.array(*map(build_cell_key, grouping_sets)))
    )


def build_totals_cube(statistics: DataFrame) -> DataFrame:
    """Aggregate rows, videos, channels and views for every grouping set of region, category and month.

    `grouped_by` identifies the grouping set. Rows are pre-aggregated to one per cube cell for each
    video and each channel. Repartitioning by video and channel then lets each be deduplicated
    within one task for every grouping set, so the final shuffle contains only totals.
    """
    snapshots = filter_dated_rows(statistics).withColumn(
        "month_start", month_start(F.col("snapshot_date"))
    )
    entity_cols = ("video_id", "channel_title")
    is_video = F.grouping("video_id") == 0
    per_cell = snapshots.groupingSets(
        [[*CUBE_DIMENSIONS, c] for c in entity_cols], *CUBE_DIMENSIONS, *entity_cols
    ).agg(
        F.when(is_video, F.count("*")).alias("n_rows"),
        F.when(is_video, F.sum("views")).alias("views"),
    )
    per_grouping_set = (
        _expand_grouping_sets(per_cell.repartition(*entity_cols))
        .groupBy(*entity_cols, "grouped_by", *CUBE_DIMENSIONS)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("views").alias("views"))
    )
    return per_grouping_set.groupBy("grouped_by", *CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("video_id").alias("n_videos"),
        F.count("channel_title").alias("n_channels"),
        total("views").alias("total_views"),
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store totals and subtotals so that dashboards can drill down without rescanning."""
    cube = build_totals_cube(read_input(spark, data_dir, "video_statistics"))
    return (
        (lake or Lake.scratch(spark)).table("dashboard_cube").write(cube, "overwrite")
    )
