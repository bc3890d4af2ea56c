"""Incremental updates to the cleansed history and its daily summary for reloaded and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import format_period
from trendlake.operators.ranking import deduplicate_by_max
from trendlake.plans.cleansing import to_history_schema, filter_regions
from trendlake.session import Steps, collect_bounded, materialize
from trendlake.snapshots import (
    SNAPSHOT_KEY,
    filter_dated_rows,
    has_snapshot_key,
    total,
    filter_video_snapshots,
    with_snapshot_date,
)
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import LOAD_ID, Table

# Columns that rank rows with the same region, day and video, in priority order.
_DEDUP_ORDER = (
    "loaded_at",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "category_id",
    "title",
)
_MERGE_ORDER = ("loaded_at", "is_stored", "views", "likes", "title")

# Maximum number of distinct dates that a two-digit year format can represent.
_MAX_DAYS = 36_525


def period_partition_columns(period: str) -> tuple[str, str]:
    """Return the partition columns of a snapshot table: the region and the period ('month' or 'day').

    A merge rewrites only the affected partitions. Use 'day' when monthly partitions are too large.
    """
    return "region", f"snapshot_{period}"


def with_period(snapshots: DataFrame, period: str) -> DataFrame:
    """Add the month or day partition column derived from `snapshot_date`."""
    return snapshots.withColumn(
        f"snapshot_{period}", format_period(F.col("snapshot_date"), period)
    )


def deduplicate_snapshots(statistics: DataFrame) -> DataFrame:
    """Return the latest loaded row per region, day and video, with the original row count in `n_rows`."""
    snapshots = filter_video_snapshots(statistics.drop("n_rows"))
    return deduplicate_by_max(
        snapshots, SNAPSHOT_KEY, _DEDUP_ORDER, F.count("*").alias("n_rows")
    )


def dedupe_snapshots(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate repeated runs and reloads to one snapshot per region, day and video, and write the result."""
    target = (lake or Lake.scratch(spark)).table("snapshots", ["region"])
    deduplicated = deduplicate_snapshots(
        read_input(spark, data_dir, "video_statistics")
    )
    metric_cols = ("views", "likes", "dislikes", "comment_count")
    # The rows are already evenly partitioned by key and sorted by region, so skip the second shuffle.
    return target.write(deduplicated, "overwrite", rebalance=False).select(
        *SNAPSHOT_KEY, "title", "category_id", *metric_cols, "loaded_at", "n_rows"
    )


def _merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    latest = deduplicate_by_max(
        combined, SNAPSHOT_KEY, _MERGE_ORDER, F.bool_or("is_stored").alias("was_stored")
    )
    is_update = F.col("was_stored") & ~F.col("is_stored")
    action = F.when(is_update, "updated").otherwise(F.col("merge_action"))
    return latest.withColumn("merge_action", action).drop("is_stored", "was_stored")


def _filter_newer_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that are new or newer than the stored row. Reads only stored keys and load times."""
    load_times = stored.select(*SNAPSHOT_KEY, F.struct("loaded_at").alias("stored_at"))
    is_newer = F.col("stored_at").isNull() | (
        F.struct("loaded_at") > F.col("stored_at")
    )
    return (
        incoming.join(load_times, list(SNAPSHOT_KEY), "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )


def merge_snapshots(
    statistics: DataFrame,
    target: Table,
    quarantine: Table,
    load_id: str,
    *,
    period: str = "month",
    new_rows_are: str = "inserted",
) -> DataFrame:
    """Upsert cleansed rows into `target`, keeping the latest row per region, day and video.

    The merge is idempotent: stored rows take precedence on ties, and `merge_action` records the
    operation that last set a row's values. Rows without a valid key go to `quarantine`. The batch
    is read once, and only partitions with inserted or updated rows are rewritten.
    """
    stored = target.stored()
    batch = with_snapshot_date(statistics)
    with Steps() as steps:
        if stored is not None:
            batch = steps.store(batch)
        quarantine.add(batch.filter(~has_snapshot_key()).drop("snapshot_date"), load_id)
        updates = with_period(batch.filter(has_snapshot_key()), period)
        if stored is not None:
            updates = steps.advance(
                _filter_newer_rows(updates, target.touched_by(updates))
            )
            if updates.isEmpty():
                return stored
        return target.merge(
            updates.withColumn("merge_action", F.lit(new_rows_are)),
            SNAPSHOT_KEY,
            _merge_latest,
        )


def upsert_statistics(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    period: str = "month",
    load_id: str = "landing",
) -> DataFrame:
    """Upsert newly landed rows into the snapshot table, seeding it from the cleansed history on the first run."""
    lake = lake or Lake.scratch(spark)
    target = lake.table("current_statistics", period_partition_columns(period))
    quarantine = lake.table("unkeyed_statistics", [LOAD_ID])
    if target.stored() is None:
        history = read_input(spark, data_dir, "video_statistics")
        merge_snapshots(
            history, target, quarantine, "history", period=period, new_rows_are="kept"
        )
    batch = to_history_schema(
        filter_regions(read_input(spark, data_dir, "raw_statistics"))
    )
    return merge_snapshots(batch, target, quarantine, load_id, period=period).select(
        *SNAPSHOT_KEY, "title", "views", "likes", "loaded_at", "merge_action"
    )


def _aggregate_daily_metrics(df: DataFrame, action: Column) -> DataFrame:
    return df.groupBy("region", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("video_id").alias("n_videos"),
        total("views").alias("total_views"),
        action.alias("refresh_action"),
    )


def refresh_summary(
    statistics: DataFrame, summary: Table, watermark_table: Table, since: str
) -> DataFrame:
    """Recompute the regions and days that have rows loaded at or after the timestamp `since`.

    `watermark_table` holds the latest load time seen by a completed refresh; older rows trigger no
    recomputation. Distinct video counts are not additive, so each affected day is recomputed in full.
    The date filter is pushed down to the scan to skip files and row groups with no affected days.
    """
    is_new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")
    if summary.stored() is None:
        summary.write(
            _aggregate_daily_metrics(
                filter_dated_rows(statistics.filter(~is_new)), F.lit("kept")
            ),
            "overwrite",
        )

    watermarks = watermark_table.stored()
    watermark = (
        watermarks.agg(F.max("loaded_at").cast("string")).first()[0]
        if watermarks is not None
        else None
    )
    recent = statistics.filter(
        is_new & (F.col("loaded_at") >= F.lit(watermark or since).cast("timestamp_ntz"))
    )
    affected_keys = materialize(
        filter_dated_rows(recent)
        .groupBy("region", "trending_date")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    days = collect_bounded(
        affected_keys.select("trending_date").distinct(), _MAX_DAYS, "days"
    )
    affected_rows = statistics.filter(
        F.col("trending_date").isin([day for (day,) in days])
    ).join(affected_keys, ["region", "trending_date"], "semi")
    action = F.when(F.bool_and(is_new), "inserted").otherwise("updated")
    updates = _aggregate_daily_metrics(with_snapshot_date(affected_rows), action)
    refreshed = summary.upsert(updates, ["region", "snapshot_date"])
    watermark_table.write(affected_keys.agg(F.max("loaded_at").alias("loaded_at")))
    return refreshed


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: str = "2024-02-01 00:00:00",
) -> DataFrame:
    """Incrementally refresh the daily summary with rows loaded at or after `since`.

    If the summary does not exist, it is first built from the rows loaded before `since`.
    """
    lake = lake or Lake.scratch(spark)
    statistics = read_input(spark, data_dir, "video_statistics")
    return refresh_summary(
        statistics,
        lake.table("daily_summary"),
        lake.table("daily_summary_progress"),
        since,
    )
