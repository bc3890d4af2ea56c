"""Dashboard tables with region-level chart metrics.

Windows partitioned by region run only after the data is aggregated to a few rows per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time
from trendlake.operators.ranking import exact_medians
from trendlake.snapshots import (
    distinct_snapshot_keys,
    filter_dated_rows,
    total,
    filter_video_snapshots,
)
from trendlake.sources.inputs import read_input


def compute_daily_trend(statistics: DataFrame) -> DataFrame:
    """Aggregate rows and views per region and day, with the change in views since the previous snapshot."""
    daily_totals = (
        filter_dated_rows(statistics)
        .groupBy("region", "snapshot_date")
        .agg(F.count("*").alias("n_rows"), total("views").alias("total_views"))
    )
    date_window = Window.partitionBy("region").orderBy("snapshot_date")
    previous_views = F.lag("total_views").over(date_window)
    views_change = F.col("total_views") - previous_views
    return daily_totals.select(
        "*",
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        views_change.alias("views_change"),
        F.try_divide(views_change, previous_views).alias("change_ratio"),
    )


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views per region and snapshot date, with the change from the previous snapshot."""
    return compute_daily_trend(read_input(spark, data_dir, "video_statistics"))


def compute_chart_turnover(statistics: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped videos per region and day."""
    video_window = Window.partitionBy("region", "video_id").orderBy("snapshot_date")
    counts_by_last_seen = (
        distinct_snapshot_keys(statistics)
        .withColumn("last_seen", F.lag("snapshot_date").over(video_window))
        .groupBy("region", "snapshot_date", "last_seen")
        .count()
    )
    prior_days_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def count_videos_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    last_seen = F.col("last_seen")
    previous_date = F.col("previous_date")
    daily_counts = (
        counts_by_last_seen.withColumn(
            "previous_date", F.max("snapshot_date").over(prior_days_window)
        )
        .groupBy("region", "snapshot_date")
        .agg(
            F.sum("count").alias("n_videos"),
            count_videos_if(last_seen.isNull()).alias("n_debuts"),
            count_videos_if(last_seen == previous_date).alias("n_stayed"),
            count_videos_if(last_seen < previous_date).alias("n_returned"),
        )
    )
    previous_video_count = F.lag("n_videos", default=0).over(
        Window.partitionBy("region").orderBy("snapshot_date")
    )
    return daily_counts.withColumn(
        "n_dropped", previous_video_count - F.col("n_stayed")
    )


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each region's chart changes between consecutive snapshots."""
    return compute_chart_turnover(read_input(spark, data_dir, "video_statistics"))


def summarize_publish_hours(statistics: DataFrame) -> DataFrame:
    """Compute video count and median peak views per region, publish weekday and UTC publish hour."""
    videos = (
        statistics.filter(F.col("video_id").isNotNull())
        .groupBy("region", "video_id")
        .agg(
            F.min(parse_publish_time(F.col("publish_time"))).alias("published_at"),
            F.max("views").alias("peak_views"),
        )
        .filter(F.col("published_at").isNotNull())
    )
    binned_videos = videos.select(
        "region",
        (F.weekday(F.col("published_at").cast("date")) + 1).alias("publish_weekday"),
        F.hour("published_at").alias("publish_hour"),
        "peak_views",
    )
    medians = exact_medians(
        binned_videos, ["region", "publish_weekday", "publish_hour"], "peak_views"
    )
    return medians.withColumnsRenamed(
        {"n_rows": "n_videos", "median": "median_peak_views"}
    )


def publish_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each region's trending videos were published and their median peak views."""
    return summarize_publish_hours(read_input(spark, data_dir, "video_statistics"))


def _explode_region_pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted `regions` array into all pairs (`a`, `b`) where `a` precedes `b`.

    The pairs form a region-by-region matrix, so their number does not grow with the data.
    """
    exploded = df.select("*", F.posexplode("regions").alias("position", "a"))
    remaining_regions = F.slice("regions", F.col("position") + 2, F.size("regions"))
    return exploded.select("*", F.explode(remaining_regions).alias("b")).drop(
        "regions", "position"
    )


def compute_region_overlap(statistics: DataFrame) -> DataFrame:
    """Count the videos shared by each pair of regions, and how many trended first in each."""
    first_seen = (
        filter_video_snapshots(statistics)
        .groupBy("video_id", "region")
        .agg(F.min(F.unix_date("snapshot_date")).alias("day"))
    )
    # Group videos with the same propagation pattern (same regions and day offsets), so each pattern
    # is exploded into pairs once and weighted by its count. A video has at most one entry per region.
    region_days = F.sort_array(F.collect_list(F.struct("region", "day")))
    pattern_counts = (
        first_seen.groupBy("video_id")
        .agg(region_days.alias("regions"), F.min("day").alias("first_day"))
        .filter(F.size("regions") > 1)
        .groupBy(
            F.transform(
                "regions",
                lambda entry: entry.withField("day", entry["day"] - F.col("first_day")),
            ).alias("regions")
        )
        .count()
    )
    lag = F.col("b.day") - F.col("a.day")
    weight = F.col("count")
    overlap = (
        _explode_region_pairs(pattern_counts)
        .groupBy(
            F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b")
        )
        .agg(
            F.sum(weight).alias("n_shared"),
            F.sum(F.when(lag > 0, weight)).alias("n_a_first"),
            F.sum(F.when(lag < 0, weight)).alias("n_b_first"),
            (F.sum(lag * weight) / F.sum(weight)).alias("mean_lag_days"),
        )
    )

    video_counts = first_seen.groupBy("region").agg(F.count("day").alias("n"))
    pairs = _explode_region_pairs(
        video_counts.agg(
            F.sort_array(F.collect_list(F.struct("region", "n"))).alias("regions")
        )
    ).select(
        F.col("a.region").alias("region_a"),
        F.col("b.region").alias("region_b"),
        F.col("a.n").alias("n_a"),
        F.col("b.n").alias("n_b"),
    )
    joined = pairs.join(overlap, ["region_a", "region_b"], "left")
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return joined.fillna(0, ["n_shared", "n_a_first", "n_b_first"]).select(
        *pairs.columns,
        "n_shared",
        jaccard.alias("jaccard"),
        "n_a_first",
        "n_b_first",
        "mean_lag_days"
    )


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure chart similarity for each pair of regions, and where shared videos trend first."""
    return compute_region_overlap(read_input(spark, data_dir, "video_statistics"))
