"""Approximate aggregates for interactive dashboards. Only fixed-size sketches are shuffled, never rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_start
from trendlake.functions.text import TAG_SEPARATOR, split_tags
from trendlake.snapshots import filter_dated_rows, filter_video_snapshots
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1% and only returns values from the input.
QUANTILE_SKETCH_SIZE = 2_400

# A frequent-items sketch that tracks k items overcounts by at most 3.5 / k of all occurrences.
_SKETCH_ERROR_FACTOR = 3.5
_ITEMS_PER_SHARD = 100_000
_MERGE_FAN_IN = 256


def _distinct_sketch(name: str) -> Column:
    # Hash first, because the sketch would otherwise ignore empty strings.
    hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def estimate_monthly_reach(statistics: DataFrame) -> DataFrame:
    """Count rows and estimate distinct videos and channels per region and month."""
    return (
        filter_dated_rows(statistics)
        .groupBy("region", month_start(F.col("snapshot_date")).alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(_distinct_sketch("video_id")).alias("est_videos"),
            F.hll_sketch_estimate(_distinct_sketch("channel_title")).alias(
                "est_channels"
            ),
        )
    )


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels per region and month."""
    return estimate_monthly_reach(read_input(spark, data_dir, "video_statistics"))


def daily_video_sketches(statistics: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of video ids per region and day."""
    grouped = filter_video_snapshots(statistics).groupBy("region", "snapshot_date")
    return grouped.agg(_distinct_sketch("video_id").alias("videos"))


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos over the trailing 7 and 28 calendar days from daily sketches."""
    date_window = Window.partitionBy("region").orderBy(F.unix_date("snapshot_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    window_28d = date_window.rangeBetween(-27, 0)
    return sketches.select(
        "region",
        "snapshot_date",
        F.count("*").over(window_28d).alias("n_days_28d"),
        F.hll_sketch_estimate(F.hll_union_agg("videos").over(window_7d)).alias(
            "est_videos_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("videos").over(window_28d)).alias(
            "est_videos_28d"
        ),
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store a sketch per region and day, and estimate rolling reach from the stored sketches."""
    table = (lake or Lake.scratch(spark)).table("daily_video_sketches")
    sketches = daily_video_sketches(read_input(spark, data_dir, "video_statistics"))
    return estimate_rolling_reach(table.write(sketches, "overwrite"))


def estimate_view_quantiles(statistics: DataFrame) -> DataFrame:
    """Compute exact min and max views and approximate p50, p90 and p99 per region and category."""
    sketch = F.kll_sketch_agg_bigint("views", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(sketch, F.lit([0.5, 0.9, 0.99]))
    return (
        statistics.filter(F.col("views").isNotNull())
        .groupBy("region", "category_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
            quantiles[0].alias("p50_views"),
            quantiles[1].alias("p90_views"),
            quantiles[2].alias("p99_views"),
        )
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of views per region and category, for dashboard percentile bands."""
    return estimate_view_quantiles(read_input(spark, data_dir, "video_statistics"))


def _estimate_tag_counts(tags: DataFrame, n_tracked: int) -> DataFrame:
    """Estimate upper bounds on the most frequent tags' counts, using one sketch per hash shard.

    Hashing spreads the rare tags, which cause the error, across shards. Each shard's sketch is sized
    for twice its share of the tracked items.
    """
    n_shards = math.ceil(n_tracked / _ITEMS_PER_SHARD)
    sketch_size = F.lit(min(n_tracked, 2 * _ITEMS_PER_SHARD))
    shard = F.pmod(F.xxhash64("tag"), F.lit(n_shards))
    # Merge in two stages so that the final task does not become a bottleneck.
    grouped = tags.withColumns(
        {"shard": shard, "part": F.spark_partition_id() % _MERGE_FAN_IN}
    ).groupBy("shard", "part")
    sketches = grouped.agg(
        F.call_function("approx_top_k_accumulate", F.col("tag"), sketch_size).alias("s")
    )
    merged = sketches.groupBy("shard").agg(
        F.call_function("approx_top_k_combine", F.col("s"), sketch_size).alias("s")
    )
    top_tags = merged.select(
        F.inline(F.call_function("approx_top_k_estimate", F.col("s"), sketch_size))
    )
    return top_tags.toDF("tag", "est_rows")


def find_frequent_tags(
    statistics: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Return every tag on at least `min_share` of the rows, and none below `min_share - tolerance`.

    Sketches are sized from the number of tags per row so that the worst-case error is half the
    tolerance. The size is capped, as a sketch never needs to track more items than there are tags.
    """
    n_separators = F.octet_length("tags") - F.octet_length(
        F.replace("tags", F.lit(TAG_SEPARATOR))
    )
    n_rows, n_tokens = statistics.agg(F.count("*"), F.sum(n_separators + 1)).first()
    tags = statistics.select(
        F.explode(F.array_distinct(split_tags(F.col("tags")))).alias("tag")
    )

    max_error = tolerance / 2 * n_rows
    n_tracked = (
        math.ceil(n_tokens * min(_SKETCH_ERROR_FACTOR / max_error, 2))
        if n_tokens
        else 0
    )
    tag_counts = _estimate_tag_counts(tags, max(n_tracked, 16))
    frequent_tags = tag_counts.filter(
        F.col("est_rows") >= min_share * n_rows - max_error
    )
    return frequent_tags.withColumn("total_rows", F.lit(n_rows).cast("bigint"))


def approx_frequent_tags(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.02,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find the most frequent tags (heavy hitters) without keeping a count for every rare tag."""
    return find_frequent_tags(
        read_input(spark, data_dir, "video_statistics"), min_share, tolerance
    )
