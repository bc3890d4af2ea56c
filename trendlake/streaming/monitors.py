"""Streaming monitors for fetch errors and notification lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.dates import hour_start, format_period
from trendlake.sources.documents import (
    filter_bucket_notifications,
    parse_notification_records,
)
from trendlake.sources.inputs import stream_input
from trendlake.sources.lake import Lake
from trendlake.sources.pages import HTTP_TOO_MANY_REQUESTS, parse_pages
from trendlake.sources.table import LOAD_ID
from trendlake.streaming.folding import FoldedTable
from trendlake.streaming.runner import run_batches, run_aggregation_upsert

# Maximum delay after a file lands for its notification to count as on time.
NOTIFICATION_SLA = "INTERVAL 1 HOUR"

_LAG_SCHEMA = (
    "object_key string, landed_at timestamp_ntz, on_time boolean, "
    "first_received_at timestamp_ntz, lag_seconds bigint"
)

# Notifications are never retracted, so the earliest one determines a file's lag.
_EARLIEST_LAG_AGGREGATES = {
    "on_time": "max(on_time)",
    "first_received_at": "min(first_received_at)",
    "lag_seconds": "min(lag_seconds)",
}


def compute_hourly_alerts(pages_df: DataFrame, failure_share: float) -> DataFrame:
    """Compute response counts, failure counts and an alert flag per region and hour, in batch or streaming."""
    hourly_df = (
        parse_pages(pages_df)
        .groupBy("region_code", hour_start(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(~F.col("is_usable")).alias("n_failed"),
            F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "n_rate_limited"
            ),
        )
    )
    has_high_failure_rate = F.col("n_failed") / F.col("n_responses") >= failure_share
    return hourly_df.withColumn(
        "alert", (F.col("n_rate_limited") > 0) | has_high_failure_rate
    )


def stream_fetch_error_alerts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    failure_share: float = 0.2,
    every: str | None = None,
) -> DataFrame:
    """Flag each hour in which a region is rate limited or its failure rate reaches `failure_share`."""
    lake = lake or Lake.scratch(spark)
    alerts_df = compute_hourly_alerts(
        stream_input(spark, data_dir, "chart_pages"), failure_share
    )
    table = lake.table("fetch_alerts", schema=alerts_df.schema)
    run_aggregation_upsert(
        alerts_df,
        ["region_code", "hour_start"],
        table,
        lake.checkpoint("fetch_alerts"),
        every,
    )
    return table.read()


def _union_landings_and_notifications(
    files_df: DataFrame, events_df: DataFrame, period: str
) -> DataFrame:
    """Union file landings and notifications, labeled with the 'month' or 'day' in which the file landed.

    Notifications do not carry that period, so each is emitted for every period in which it could meet the SLA.
    """
    received_at = F.col("received_at")
    candidate_periods = (
        format_period(ts, period)
        for ts in (received_at, received_at - F.expr(NOTIFICATION_SLA))
    )
    notifications_df = filter_bucket_notifications(
        parse_notification_records(events_df)
    ).select(
        "object_key",
        received_at,
        F.explode(F.array_distinct(F.array(*candidate_periods))).alias(period),
    )
    landings_df = files_df.select(
        "object_key",
        "landed_at",
        format_period(F.col("landed_at"), period).alias(period),
    )
    return landings_df.unionByName(notifications_df, allowMissingColumns=True)


def _compute_notification_lags(events_df: DataFrame, period: str) -> DataFrame:
    landed_at = F.col("landed_at")
    received_at = F.col("received_at")
    files_df = events_df.filter(landed_at.isNotNull()).select(
        "object_key", landed_at, period
    )
    notifications_df = events_df.filter(received_at.isNotNull()).select(
        "object_key", received_at, period
    )
    # Use an inner join because AQE cannot split skewed partitions on the nullable side of an outer join.
    on_time_df = notifications_df.join(files_df, ["object_key", period]).filter(
        received_at.between(landed_at, landed_at + F.expr(NOTIFICATION_SLA))
    )
    first_received_at = F.min(received_at)
    return (
        files_df.unionByName(on_time_df, allowMissingColumns=True)
        .groupBy("object_key", "landed_at", period)
        .agg(
            first_received_at.isNotNull().alias("on_time"),
            first_received_at.alias("first_received_at"),
            (first_received_at - landed_at).cast("bigint").alias("lag_seconds"),
        )
    )


def stream_notification_lag(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    period: str = "month",
    every: str | None = None,
) -> DataFrame:
    """Track notification lag for landed files and flag those with no notification within an hour.

    A stream-stream join would drop data behind the watermark and delay output for the newest files.
    Instead, both sides are stored and each micro-batch recomputes the files that it references: a file
    is flagged until an on-time notification for it is processed.
    """
    lake = lake or Lake.scratch(spark)
    events_table = lake.table("landing_sightings", [period, LOAD_ID])
    schema = StructType.fromDDL(_LAG_SCHEMA).add(period, "string")
    table = lake.table("notification_lags", [period], schema=schema)
    lags_table = FoldedTable.of(
        table, ["object_key", "landed_at", period], _EARLIEST_LAG_AGGREGATES
    )
    events_df = _union_landings_and_notifications(
        stream_input(spark, data_dir, "landing_files"),
        stream_input(spark, data_dir, "arrival_events"),
        period,
    )

    def update_lags(batch_df: DataFrame, load_id: str) -> None:
        new_df = events_table.add(batch_df, load_id).filter(F.col(LOAD_ID) == load_id)
        related_df = events_table.touched_by(new_df.select(period)).join(
            new_df.select("object_key"), "object_key", "semi"
        )
        lags_table.add(_compute_notification_lags(related_df, period), load_id)

    run_batches(events_df, update_lags, lake.checkpoint("notification_lag"), every)
    return lags_table.fold().drop(period)
