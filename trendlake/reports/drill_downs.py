"""Serve dashboard drill-downs by date or by video from a single clustered copy of the history.

Rows are sorted by date and then by video, so each date occupies a contiguous range of row groups. A video
occupies one short range per date it trended, and Bloom filters let readers skip the other dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import format_period
from trendlake.plans.history import with_period
from trendlake.snapshots import SNAPSHOT_KEY, with_snapshot_date
from trendlake.sources.clustering import ROW_GROUP_BYTES, Clustering
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import Table

_MONTH = "snapshot_month"


def drill_down_table(lake: Lake) -> Table:
    """Return the month-partitioned history table used for lookups."""
    return lake.table("drill_down_statistics", [_MONTH])


def write_drill_down_table(
    statistics: DataFrame, table: Table, row_group_bytes: int = ROW_GROUP_BYTES
) -> DataFrame:
    """Overwrite the table with all rows and columns of `statistics`, plus `snapshot_date`."""
    clustering = Clustering(
        ["snapshot_date", "video_id"], ["video_id"], row_group_bytes
    )
    return clustering.write(
        table, with_period(with_snapshot_date(statistics), "month"), "overwrite"
    )


def filter_by_date(df: DataFrame, day: str) -> DataFrame:
    """Return the rows for one ISO date. Partition pruning avoids listing other months' files."""
    date = F.lit(day).cast("date")
    return df.filter(
        (F.col(_MONTH) == format_period(date, "month"))
        & (F.col("snapshot_date") == date)
    )


def filter_by_video(df: DataFrame, video_id: str | None) -> DataFrame:
    """Return the rows that match `video_id` exactly, including those with no snapshot date."""
    return df.filter(F.col("video_id") == F.lit(video_id))


def serve_drill_downs(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    day: str = "2024-01-15",
    video_id: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Look up one date and one video in a copy of the history clustered for data skipping.

    The copy is built on the first call, or when `rebuild` is set. `video_id` defaults to the
    smallest non-empty video id on that date.
    """
    table = drill_down_table(lake or Lake.scratch(spark))
    stored = table.stored()
    if stored is None or rebuild:
        stored = write_drill_down_table(
            read_input(spark, data_dir, "video_statistics"), table
        )
    day_rows = filter_by_date(stored, day)
    if video_id is None:
        video_id = day_rows.agg(F.min(F.nullif("video_id", F.lit("")))).first()[0]
    output_cols = (
        *SNAPSHOT_KEY,
        "title",
        "channel_title",
        "category_id",
        "views",
        "likes",
        "comment_count",
        "loaded_at",
    )
    video_rows = filter_by_video(stored, video_id).select(
        F.lit("video").alias("lookup"), *output_cols
    )
    return day_rows.select(F.lit("day").alias("lookup"), *output_cols).unionByName(
        video_rows
    )
