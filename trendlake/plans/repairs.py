"""Repair the cleansed history from the other inputs: backfill missing days and update removal flags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import format_trending_date
from trendlake.functions.json import json_member, json_string
from trendlake.functions.text import clean_text
from trendlake.operators.csv_files import parse_valid_records, split_csv_files
from trendlake.operators.joins import join_lookup
from trendlake.plans.cleansing import cleanse
from trendlake.plans.extraction import has_statistics, restore_empty_strings
from trendlake.plans.history import period_partition_columns, with_period
from trendlake.schemas import LANDING_COLUMNS
from trendlake.session import Steps, broadcast_if_small, materialize
from trendlake.snapshots import filter_dated_rows, total, with_snapshot_date
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import format_load_id
from trendlake.sources.pages import explode_page_items
from trendlake.sources.table import LOAD_ID, Table

_REGION_DAY_KEY = ["region", "snapshot_date"]
_BACKFILL = "backfill"


def find_missing_days(statistics: DataFrame) -> DataFrame:
    """Return the region-days within the history's date range that have no rows."""
    existing_days = materialize(
        with_snapshot_date(
            statistics.select("region", "trending_date").distinct()
        ).select(*_REGION_DAY_KEY)
    )
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in existing_days.agg(
            F.min(_REGION_DAY_KEY[1]), F.max(_REGION_DAY_KEY[1])
        ).first()
    )
    calendar = (
        existing_days.select("region")
        .distinct()
        .withColumn("snapshot_date", F.explode(F.sequence(min_date, max_date)))
    )
    return calendar.join(existing_days, _REGION_DAY_KEY, "anti")


def _candidate_regions(object_key: Column) -> Column:
    """Return every substring between an object key's leading 'region=' and one of its slashes."""
    parts = F.split(F.substr(object_key, F.lit(len("region=") + 1)), "/")
    prefixes = F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"),
    )
    return F.when(object_key.startswith("region="), prefixes)


def _read_gap_records(files: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the cleansed records for the missing days, parsing only files that contain one of those dates."""
    formatted_date = format_trending_date(F.col("snapshot_date"))
    missing_days = gaps.groupBy("region").agg(
        F.collect_set(formatted_date).alias("days")
    )
    dates_in_file = F.regexp_extract_all("csv_text", F.lit(r"\d\d\.\d\d\.\d\d"), 0)
    region_files = files.withColumn(
        "region", F.explode(_candidate_regions(F.col("object_key")))
    )
    matching_files = (
        join_lookup(region_files, missing_days, ["region"])
        .filter(F.arrays_overlap(dates_in_file, "days"))
        .drop("days")
    )
    records = restore_empty_strings(
        parse_valid_records(split_csv_files(matching_files), LANDING_COLUMNS)
    )
    gap_records = filter_dated_rows(records).join(gaps, _REGION_DAY_KEY, "semi")
    renamed = gap_records.withColumnsRenamed(
        {"landed_at": "loaded_at", "object_key": "source_key"}
    )
    return cleanse(renamed, keep=["loaded_at", "source_key"])


def backfill(history: Table, files: DataFrame) -> DataFrame:
    """Backfill the stored history's missing days, and return current counts for every day ever missing.

    Each backfill is a separate load that is committed atomically and never replaced. A backfilled day
    is no longer a gap, so files that are later re-sent or expired have no effect on it.
    """
    stored = history.stored()
    is_backfill = F.col(LOAD_ID).startswith(_BACKFILL)
    gaps = materialize(find_missing_days(stored))
    if not gaps.isEmpty():
        n_backfills = sum(
            load_id.startswith(_BACKFILL) for load_id in history.load_ids()
        )
        stored = history.add(
            _read_gap_records(files, gaps),
            f"{_BACKFILL}-{format_load_id(n_backfills + 1)}",
        )
    counts = (
        with_snapshot_date(stored.filter(is_backfill))
        .groupBy(*_REGION_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_key").alias("n_files"),
            F.count_distinct(F.nullif("video_id", F.lit(""))).alias("n_videos"),
            total("views").alias("total_views"),
        )
    )
    return gaps.join(counts, _REGION_DAY_KEY, "full").fillna(0)


def backfill_missing_days(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill the history's missing region-days from the landed files, and return counts for each."""
    history = (lake or Lake.scratch(spark)).table(
        "repaired_statistics", ["region", LOAD_ID]
    )
    if history.stored() is None:
        statistics = read_input(spark, data_dir, "video_statistics")
        history.add(
            statistics.withColumn("source_key", F.lit(None).cast("string")),
            "history",
            rebalance=False,
        )
    return backfill(history, read_documents(spark, data_dir, "landing_files"))


def detect_removed_videos(pages: DataFrame) -> DataFrame:
    """Return each video in the responses with the time `since` which it has had no statistics, or null."""
    item = F.col("item")
    fetched_at = F.col("fetched_at")
    video_id = clean_text(json_string(json_member(item, ["id"])))
    observations = explode_page_items(pages).select(
        video_id.alias("video_id"), fetched_at, has_statistics(item).alias("is_live")
    )
    observations = materialize(observations.dropna(subset=["video_id"]).distinct())
    last_live = observations.groupBy("video_id").agg(
        F.max(F.when(F.col("is_live"), fetched_at)).alias("last_live")
    )
    is_after_last_live = F.col("last_live").isNull() | (fetched_at > F.col("last_live"))
    return (
        join_lookup(observations, last_live, ["video_id"])
        .groupBy("video_id")
        .agg(F.min(F.when(is_after_last_live, fetched_at)).alias("since"))
    )


def flag_removed(statistics: DataFrame, removal_status: DataFrame) -> DataFrame:
    """Set `video_error_or_removed` and `removed_since` on all rows of the videos in `removal_status`.

    `removal_status` is the materialized output of `detect_removed_videos`.
    """
    removal_status = broadcast_if_small(removal_status).withColumn(
        "is_removed", F.col("since").isNotNull()
    )
    flagged = statistics.join(removal_status, "video_id", "left").withColumns(
        {
            "video_error_or_removed": F.coalesce(
                "is_removed", "video_error_or_removed"
            ),
            "removed_since": F.nvl2("is_removed", "since", "removed_since"),
        }
    )
    return flagged.drop("is_removed", "since")


def update_removal_flags(history: Table, removal_status: DataFrame) -> DataFrame:
    """Update a stored history with the output of `detect_removed_videos`, and return it.

    Change detection reads only ids and flags, and only the affected partitions are rewritten. Their
    rows are joined with just the changed videos, which are usually few enough to broadcast.
    """
    stored, since = history.read(), F.col("since")
    flag_matches = F.col("video_error_or_removed").eqNullSafe(since.isNotNull())
    is_current = flag_matches & F.col("removed_since").eqNullSafe(since)
    outdated = stored.join(removal_status, "video_id").filter(~is_current)
    with Steps() as steps:
        changes = steps.store(
            outdated.select(*history.partition_by, "video_id", "since").distinct()
        )
        if changes.isEmpty():
            return stored
        changed_videos = steps.store(changes.select("video_id", "since").distinct())
        flagged = flag_removed(history.touched_by(changes), changed_videos)
        return history.write(flagged, "overwrite_partitions", rebalance=False)


def mark_removed_videos(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Flag videos in the stored history as likely removed if they were last listed without statistics."""
    history = (lake or Lake.scratch(spark)).table(
        "flagged_statistics", period_partition_columns("month")
    )
    with Steps() as steps:
        removal_status = steps.store(
            detect_removed_videos(read_documents(spark, data_dir, "chart_pages"))
        )
        if history.stored() is None:
            dated = with_period(
                with_snapshot_date(read_input(spark, data_dir, "video_statistics")),
                "month",
            )
            unflagged = dated.withColumn(
                "removed_since", F.lit(None).cast("timestamp_ntz")
            )
            flagged = history.write(
                flag_removed(unflagged, removal_status), "overwrite", rebalance=False
            )
        else:
            flagged = update_removal_flags(history, removal_status)
    return flagged.select(
        "region",
        "trending_date",
        "video_id",
        "views",
        "loaded_at",
        "video_error_or_removed",
        "removed_since",
    )
