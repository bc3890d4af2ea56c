"""Snapshot helpers for jobs and reports. A snapshot is one video on one region's chart on one day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.dates import parse_trending_date

SNAPSHOT_KEY = ("region", "snapshot_date", "video_id")


def with_snapshot_date(statistics_df: DataFrame) -> DataFrame:
    """Add `snapshot_date`, which is null where `trending_date` is not a valid date."""
    snapshot_date = parse_trending_date(F.col("trending_date"))
    return statistics_df.withColumn(
        "snapshot_date", with_pushdown_barrier(snapshot_date)
    )


def filter_dated_rows(statistics_df: DataFrame) -> DataFrame:
    """Add `snapshot_date` and keep only rows with a valid date."""
    return with_snapshot_date(statistics_df).filter(F.col("snapshot_date").isNotNull())


def filter_video_snapshots(statistics_df: DataFrame) -> DataFrame:
    """Keep only rows with a valid date and a non-null `video_id`."""
    return filter_dated_rows(statistics_df.filter(F.col("video_id").isNotNull()))


def distinct_snapshot_keys(statistics_df: DataFrame) -> DataFrame:
    """Return the distinct (region, snapshot_date, video_id) keys.

    Repeated loads are deduplicated to one row per region, video and day, which bounds the size of
    any window over a video's dates.
    """
    return filter_video_snapshots(statistics_df).select(*SNAPSHOT_KEY).distinct()


def has_snapshot_key() -> Column:
    """Return a predicate for rows with a non-empty `video_id` and a non-null `snapshot_date`."""
    return F.coalesce(
        (F.col("video_id") != "") & F.col("snapshot_date").isNotNull(), F.lit(False)
    )


def total(count_col: str | Column) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count_col), F.lit(0))
