"""Cleanse landed data: cast text to typed columns and resolve related schema issues."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_time
from trendlake.operators.choice import (
    infer_text_kinds,
    resolve_text_choices,
    value_of_kind,
)
from trendlake.operators.mapping import ColumnMapping, apply_mapping, identity_mappings
from trendlake.operators.null_fields import count_non_null_values, without_null_fields
from trendlake.schemas import CLEANSED_REGIONS, CLEANSED_TYPES
from trendlake.session import ensure_parallelism, create_literal_df
from trendlake.snapshots import with_snapshot_date
from trendlake.sources.inputs import read_input, register_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import Table

# Default column mappings for exporting landed rows to downstream tools.
EXPORT_MAPPINGS = (
    ColumnMapping("video_id", "video_id", "string"),
    ColumnMapping("region", "region_code", "string"),
    ColumnMapping("channel_title", "channel_name", "string"),
    ColumnMapping("channel_id", "channel_id", "string"),
    ColumnMapping("views", "view_count", "bigint"),
    ColumnMapping("likes", "like_count", "bigint"),
    ColumnMapping("ratings_disabled", "ratings_off", "boolean"),
)

# Landed columns in which upstream producers are known to mix types.
MIXED_COLUMNS = ("views", "likes", "comments_disabled")


def filter_regions(
    df: DataFrame, regions: Sequence[str] = CLEANSED_REGIONS
) -> DataFrame:
    """Filter rows by exact region match. Partition pruning applies if the table is partitioned by region."""
    return df.filter(F.col("region").isin(*regions))


def cleanse(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map landed rows to the 17 typed columns, followed by the unchanged columns in `keep`.

    Every column gets an explicit type regardless of the input, so none is ambiguous or
    untyped, and all runs share one schema.
    """
    passthrough_types = {
        name: data_type for name, data_type in raw_df.dtypes if name in keep
    }
    return apply_mapping(raw_df, identity_mappings(CLEANSED_TYPES | passthrough_types))


def to_history_schema(raw_df: DataFrame) -> DataFrame:
    """Convert landed rows to the cleansed history schema, using `landed_at` as `loaded_at`."""
    return cleanse(raw_df, keep=["landed_at"]).withColumnRenamed(
        "landed_at", "loaded_at"
    )


def cleanse_table(
    spark: SparkSession,
    lake: Lake,
    source_table: str,
    target: str = "cleansed_statistics",
    regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Cleanse the given regions of a raw catalog table and append them to `target`, in few files per region."""
    cleansed_df = cleanse(filter_regions(spark.table(source_table), regions))
    return lake.table(target, ["region"]).write(cleansed_df)


def cleanse_raw_statistics(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Register the raw table in the catalog, cleanse the given regions and return the cleansed table."""
    lake = lake or Lake.scratch(spark)
    source_table = register_input(lake, data_dir, "raw_statistics")
    return cleanse_table(spark, lake, source_table, regions=regions)


def apply_column_mapping(
    spark: SparkSession,
    data_dir: str,
    mappings: Iterable[Sequence[str]] = EXPORT_MAPPINGS,
) -> DataFrame:
    """Select, rename and cast the landed columns using (source, target, type) mappings."""
    return apply_mapping(read_input(spark, data_dir, "raw_statistics"), mappings)


def resolve_choice_text(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    columns: Sequence[str] = MIXED_COLUMNS,
) -> DataFrame:
    """Write landed rows with each mixed-type column split into one field per type, and return those fields."""
    lake = lake or Lake.scratch(spark)
    raw_df = read_input(spark, data_dir, "raw_statistics")
    kinds = infer_text_kinds(raw_df, columns)
    resolved_df = resolve_text_choices(ensure_parallelism(raw_df), kinds)
    written_df = lake.table("resolved_statistics").write(resolved_df, "overwrite")
    fields = (
        value_of_kind(F.col(name), kinds[name], kind).alias(f"{name}_{kind}")
        for name in columns
        for kind in ("long", "boolean", "string")
    )
    return written_df.select("source_key", "video_id", *fields)


def write_without_null_fields(df: DataFrame, target: Table) -> DataFrame:
    """Write `df` without its all-null fields and return a report with one row per top-level column."""
    counts = count_non_null_values(df)
    written_df = target.write(without_null_fields(df, counts), "overwrite")
    written_cols = set(written_df.columns)
    n_rows = written_df.count()
    report = [
        {
            "column_name": name,
            "n_values": counts[(name,)],
            "dropped": name not in written_cols,
            "n_rows": n_rows,
        }
        for name in df.columns
    ]
    return create_literal_df(
        target.spark,
        report,
        "column_name string, n_values bigint, dropped boolean, n_rows bigint",
    )


def drop_null_fields(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the statistics without their all-null columns and report which were dropped."""
    target = (lake or Lake.scratch(spark)).table("trimmed_statistics")
    return write_without_null_fields(
        read_input(spark, data_dir, "video_statistics"), target
    )


def with_typed_dates(statistics: DataFrame) -> DataFrame:
    """Add `snapshot_date`, `published_at` and the days between them; unparseable values become null."""
    dated_df = with_snapshot_date(statistics).withColumn(
        "published_at", parse_publish_time(F.col("publish_time"))
    )
    age_days = F.datediff("snapshot_date", F.col("published_at").cast("date"))
    return dated_df.withColumn("age_days", age_days)


def parse_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trending date and publish time of the statistics, keeping the original string columns."""
    statistics = read_input(spark, data_dir, "video_statistics")
    return with_typed_dates(
        statistics.select("region", "video_id", "trending_date", "publish_time")
    )


def history_and_landing(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Cast the landed rows, union them with the history by column name and tag each row with its `origin`."""
    landing_df = cleanse(raw_df, keep=["source_key", "landed_at"])
    return history_df.withColumn("origin", F.lit("history")).unionByName(
        landing_df.withColumn("origin", F.lit("landing")), allowMissingColumns=True
    )


def union_history_and_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleansed history with the rows not yet cleansed, without deduplicating."""
    combined_df = history_and_landing(
        read_input(spark, data_dir, "video_statistics"),
        read_input(spark, data_dir, "raw_statistics"),
    )
    snapshot_cols = (
        "region",
        "video_id",
        "trending_date",
        "title",
        "category_id",
        "views",
    )
    return combined_df.select(
        "origin", *snapshot_cols, "loaded_at", "source_key", "landed_at"
    )
