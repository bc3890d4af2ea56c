"""Streaming updates to the warehouse and dashboard tables that tolerate out-of-order data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.cleansing import cleanse, filter_regions
from trendlake.plans.dimensions import with_category_title
from trendlake.plans.history import period_partition_columns, with_period
from trendlake.schemas import CLEANSED_REGIONS
from trendlake.snapshots import (
    SNAPSHOT_KEY,
    filter_dated_rows,
    has_snapshot_key,
    total,
    filter_video_snapshots,
    with_snapshot_date,
)
from trendlake.sources.inputs import read_input, stream_input
from trendlake.sources.lake import Lake
from trendlake.streaming.folding import FoldedTable, max_row_aggregates
from trendlake.streaming.runner import run_batches, run_aggregation_upsert

# A row is late if it is loaded at least this many days after its snapshot date.
LATE_DAYS = 2

# SQL aggregates that merge a video's partial state rows within a month or day.
_PERIOD_STATE_AGGREGATIONS = {
    "first_date": "min(first_date)",
    "day_bits": "bit_or(day_bits)",
    "peak_views": "max(peak_views)",
    "latest": "max(latest)",
}


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Cleanse landed rows, join them with categories and upsert them into the warehouse.

    For each region, day and video, the row with the latest `landed_at` is kept regardless of arrival order.
    """
    lake = lake or Lake.scratch(spark)
    raw_df = filter_regions(stream_input(spark, data_dir, "raw_statistics"), regions)
    snapshots_df = with_snapshot_date(cleanse(raw_df, keep=["landed_at"])).filter(
        has_snapshot_key()
    )
    categories_df = read_input(spark, data_dir, "video_categories")
    enriched_df = with_category_title(
        with_period(snapshots_df, period), categories_df, "left"
    )
    table = lake.table(
        "live_warehouse", period_partition_columns(period), schema=enriched_df.schema
    )
    latest_row_aggregates = max_row_aggregates(
        enriched_df.columns, SNAPSHOT_KEY, ["landed_at", "views", "category_id"]
    )
    warehouse_table = FoldedTable.of(table, SNAPSHOT_KEY, latest_row_aggregates)
    run_batches(enriched_df, warehouse_table.add, lake.checkpoint("warehouse"), every)
    return warehouse_table.fold().select(
        *SNAPSHOT_KEY, "category_id", "category_title", "views", "landed_at"
    )


def aggregate_daily_totals(statistics_df: DataFrame) -> DataFrame:
    """Aggregate row counts, late rows, views and the last load time per region and day, in batch or streaming."""
    is_late = F.datediff(F.col("loaded_at").cast("date"), "snapshot_date") >= LATE_DAYS
    return (
        filter_dated_rows(statistics_df)
        .groupBy("region", "snapshot_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late).alias("n_late_rows"),
            total("views").alias("total_views"),
            F.max("views").alias("max_views"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running totals per region and day, including rows that arrive days late."""
    lake = lake or Lake.scratch(spark)
    totals_df = aggregate_daily_totals(
        stream_input(spark, data_dir, "video_statistics")
    )
    table = lake.table("live_daily_totals", schema=totals_df.schema)
    run_aggregation_upsert(
        totals_df,
        ["region", "snapshot_date"],
        table,
        lake.checkpoint("daily_totals"),
        every,
    )
    return table.read()


def summarize_video_state(state_df: DataFrame) -> DataFrame:
    """Roll up the stored state into the date range, day count, peak views and latest metrics per region and video."""
    latest_snapshot = F.max("latest")
    return state_df.groupBy("region", "video_id").agg(
        F.min("first_date").alias("first_date"),
        latest_snapshot["snapshot_date"].alias("last_date"),
        F.sum(F.bit_count("day_bits")).alias("n_days"),
        F.max("peak_views").alias("peak_views"),
        *(latest_snapshot[name].alias(name) for name in ("views", "likes", "title")),
    )


def stream_latest_video_state(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Maintain each video's latest state per region, tolerating duplicate and out-of-order snapshots.

    The state table has one fixed-size row per region, video and `period`, with a bitmask of the days
    seen. Each micro-batch appends partial state rows, which the `video_state` view reflects immediately.
    """
    lake = lake or Lake.scratch(spark)
    snapshot_date = F.col("snapshot_date")
    keys = (*period_partition_columns(period), "video_id")
    snapshots_df = filter_video_snapshots(
        stream_input(spark, data_dir, "video_statistics")
    )
    partial_state_df = with_period(snapshots_df, period).select(
        *keys,
        snapshot_date.alias("first_date"),
        F.call_function("shiftleft", F.lit(1), F.day(snapshot_date) - 1).alias(
            "day_bits"
        ),
        F.col("views").alias("peak_views"),
        F.struct(snapshot_date, "loaded_at", "views", "likes", "title").alias("latest"),
    )
    table = lake.table(
        "video_state", period_partition_columns(period), schema=partial_state_df.schema
    )
    state_table = FoldedTable.of(table, keys, _PERIOD_STATE_AGGREGATIONS)
    run_batches(
        partial_state_df, state_table.add, lake.checkpoint("video_state"), every
    )
    return summarize_video_state(state_table.fold())
