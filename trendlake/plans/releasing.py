"""Republish reprocessed days, validating each against the live release before replacing it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.cleansing import to_history_schema, filter_regions
from trendlake.schemas import CLEANSED_REGIONS
from trendlake.session import Steps
from trendlake.snapshots import total, with_snapshot_date
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import format_load_id
from trendlake.sources.releases import FOLDER, ReleasedTable, many_small_partitions
from trendlake.sources.table import LOAD_ID

# A slice is one region-day partition. It is published, replaced or held back as a unit.
SLICE_KEY = ["region", "snapshot_date"]


def released_statistics(lake: Lake) -> ReleasedTable:
    """Return the released statistics table that consumers query."""
    return ReleasedTable(lake, "released_statistics", SLICE_KEY)


def _slice_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_distinct(F.nullif("video_id", F.lit(""))).alias("n_videos"),
        total("views").alias("total_views"),
    ]


def _decide_slice_actions(candidates: DataFrame, live: DataFrame) -> DataFrame:
    """Return each slice's `action`, the folder and metrics to publish, and any `held` folder."""
    slice_info = F.struct(FOLDER, "n_rows", "n_videos", "total_views")
    old = F.col("old")
    new = F.col("new")
    joined = live.select(*SLICE_KEY, slice_info.alias("old")).join(
        candidates.select(*SLICE_KEY, slice_info.alias("new")), SLICE_KEY, "full"
    )
    has_fewer_videos = new["n_videos"] < old["n_videos"]
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "added")
        .when(has_fewer_videos, "held")
    )
    return joined.select(
        *SLICE_KEY,
        action.otherwise("replaced").alias("action"),
        F.when(has_fewer_videos, new[FOLDER]).alias("held"),
        F.inline(F.array(F.when(new.isNull() | has_fewer_videos, old).otherwise(new))),
    )


def validate_and_release(statistics: DataFrame, lake: Lake, release: int) -> None:
    """Publish the slices of cleansed rows on top of the live release, unless `release` already exists.

    A slice with fewer videos than its live version is treated as a bad run and held back. Its rows, and
    rows without a valid date, go to `unreleased_statistics`. Validation uses the metrics in the manifest,
    so the live data is not scanned.
    """
    table = released_statistics(lake)
    existing_releases = table.releases()
    if release in existing_releases:
        table.catch_up()
        return
    rows = with_snapshot_date(statistics)
    staged = table.stage(rows)
    is_undated = F.col("snapshot_date").isNull()
    candidates = (
        staged.filter(~is_undated).groupBy(*SLICE_KEY, FOLDER).agg(*_slice_aggregates())
    )
    with Steps() as steps:
        live = (
            table.manifest(existing_releases[-1])
            if existing_releases
            else candidates.limit(0)
        )
        slice_actions = steps.store(_decide_slice_actions(candidates, live))
        held_keys = (
            slice_actions.filter(F.col("held").isNotNull())
            .select(F.concat_ws("/", *SLICE_KEY))
            .collect()
        )
        rejected = staged.filter(
            is_undated
            | F.concat_ws("/", *SLICE_KEY).isin([key for (key,) in held_keys])
        )
        reason = F.when(is_undated, "undated").otherwise("fewer_videos")
        unreleased = lake.table("unreleased_statistics", [LOAD_ID])
        unreleased.add(
            rejected.drop(FOLDER).withColumn("reason", reason), format_load_id(release)
        )
        table.publish(release, slice_actions, rows.schema)


def compare_releases(
    table: ReleasedTable, release: int, previous_release: int
) -> DataFrame:
    """Return each slice's action and its metrics in both releases, computed from the data files."""
    previous_metrics = (
        table.read(previous_release)
        .groupBy(*SLICE_KEY)
        .agg(
            F.count("*").alias("previous_rows"), total("views").alias("previous_views")
        )
    )
    return (
        table.manifest(release)
        .select(*SLICE_KEY, "action")
        .join(
            table.read(release).groupBy(*SLICE_KEY).agg(*_slice_aggregates()), SLICE_KEY
        )
        .join(previous_metrics, SLICE_KEY, "left")
        .fillna(0)
    )


def publish_checked_release(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
    release: int = 2,
) -> DataFrame:
    """Validate reprocessed days against the live table, and publish those that pass without downtime.

    The cleansed history is release 1, and the landed rows of the selected regions produce `release`.
    A per-slice comparison with the release it replaced is written to `release_comparison`.
    """
    if release < 2:
        raise ValueError("Release 1 is the history, so later ones are numbered from 2")
    lake = lake or Lake.scratch(spark)
    validate_and_release(read_input(spark, data_dir, "video_statistics"), lake, 1)
    landed = filter_regions(read_input(spark, data_dir, "raw_statistics"), regions)
    validate_and_release(to_history_schema(landed), lake, release)
    table = released_statistics(lake)
    releases = table.releases()
    with many_small_partitions(spark):
        comparison = compare_releases(
            table, release, releases[releases.index(release) - 1]
        )
        return lake.table("release_comparison").write(comparison, "overwrite")


def restore_release(spark: SparkSession, lake: Lake, release: int) -> DataFrame:
    """Roll the statistics back to an earlier release and return its manifest. No data files are rewritten."""
    table = released_statistics(lake)
    table.restore(release)
    return table.manifest(release)
