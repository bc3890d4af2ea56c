"""Data quality checks: row validation, cast failure profiling and daily volume anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.casts import (
    cast_text,
    is_blank,
    is_full_match,
    to_bigint,
    to_boolean,
)
from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.dates import parse_trending_date
from trendlake.schemas import LANDING_TYPES
from trendlake.session import ensure_parallelism, materialize
from trendlake.snapshots import filter_dated_rows
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import Table

COUNT_COLUMNS = ("views", "likes", "dislikes", "comment_count")
FLAG_COLUMNS = ("comments_disabled", "ratings_disabled")

# Each day's row count is compared with the median of the preceding BASELINE_DAYS days, and may deviate
# from it by up to TOLERANCE_FACTOR.
BASELINE_DAYS = 7
TOLERANCE_FACTOR = 2


def _row_checks() -> dict[str, Column]:
    """Return the conditions that a landed row must satisfy, keyed by rejection reason."""
    category = F.col("category_id")
    return {
        "missing_id": F.col("video_id") != "",
        "bad_date": parse_trending_date(F.col("trending_date")).isNotNull(),
        "bad_category": category.isNull()
        | (category == "")
        | to_bigint(category).isNotNull(),
        "bad_count": F.least(
            *(F.coalesce(to_bigint(F.col(name)), F.lit(-1)) for name in COUNT_COLUMNS)
        )
        >= 0,
        "bad_flag": F.least(
            *(to_boolean(F.col(name)).isNotNull() for name in FLAG_COLUMNS)
        ),
        "bad_region": is_full_match(F.col("region"), "[a-z]{2}"),
    }


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add a `reasons` column with each row's comma-separated rejection reasons, or '' if it is valid."""
    failed_checks = (
        F.when(condition, None).otherwise(reason)
        for reason, condition in _row_checks().items()
    )
    reasons = F.when(F.col("video_id") == "video_id", "header_row").otherwise(
        F.concat_ws(",", *failed_checks)
    )
    return raw.select("*", with_pushdown_barrier(reasons).alias("reasons"))


def validate(raw: DataFrame, lake: Lake) -> tuple[Table, Table]:
    """Split the rows into a valid table and a quarantine table, and return both.

    The tables are partitions of a single write, so the input is validated once and every row ends up
    in exactly one of them.
    """
    checked = with_rejection_reasons(raw)
    status = F.when(F.col("reasons") == "", "valid").otherwise("quarantined")
    checked_table = lake.table("checked_statistics", ["verdict"])
    checked_table.write(
        checked.withColumn("verdict", status), "overwrite", rebalance=False
    )

    def register_partition(status: str, df: DataFrame) -> Table:
        table = Table(
            lake.spark,
            lake.name(f"{status}_statistics"),
            f"{checked_table.path}/verdict={status}",
        )
        table.register(df.schema)
        return table

    return register_partition("valid", raw), register_partition("quarantined", checked)


def validate_raw_statistics(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate landed rows before cleansing, quarantine invalid rows intact and return their reasons."""
    raw = ensure_parallelism(read_input(spark, data_dir, "raw_statistics"))
    _, quarantine = validate(raw, lake or Lake.scratch(spark))
    return quarantine.read().select(
        "source_key", "region", "video_id", "trending_date", "reasons"
    )


def count_cast_outcomes(raw: DataFrame) -> DataFrame:
    """Count the blank, converted and failed values per region and non-string column."""
    target_types = {
        name: data_type
        for name, data_type in LANDING_TYPES.items()
        if data_type != "string"
    }

    def build_cast_result(name: str) -> Column:
        text = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(target_types[name]).alias("target_type"),
            cast_text(text, target_types[name]).isNotNull().alias("is_converted"),
            text.alias("text"),
        )

    group_keys = ("region", "column_name", "target_type")
    # Only failures are grouped by value, so partial aggregation reduces the rest to a few rows before the shuffle.
    failed_value = F.when(
        ~F.col("is_converted") & ~is_blank(F.col("text")), F.col("text")
    )
    counts = (
        raw.select("region", F.inline(F.array(*map(build_cast_result, target_types))))
        .groupBy(*group_keys, "is_converted", failed_value.alias("failure"))
        .agg(F.count("*").alias("n"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    is_failed = F.col("failure").isNotNull()
    most_frequent = F.min(F.when(is_failed, F.struct(-F.col("n"), "failure")))
    return counts.groupBy(*group_keys).agg(
        count_where(~F.col("is_converted") & ~is_failed).alias("n_blank"),
        count_where(F.col("is_converted")).alias("n_converted"),
        count_where(is_failed).alias("n_failed"),
        most_frequent["failure"].alias("commonest_failure"),
    )


def profile_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per region how many landed values are blank, cast successfully or fail to cast in cleansing."""
    return count_cast_outcomes(read_input(spark, data_dir, "raw_statistics"))


def compute_daily_coverage(statistics: DataFrame) -> DataFrame:
    """Compare each region's daily row count with its rolling median, over the table's full date range."""
    daily_counts = materialize(
        filter_dated_rows(statistics).groupBy("region", "snapshot_date").count()
    )
    calendar = daily_counts.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    ).scalar()
    # Each region's map is bounded at one entry per calendar day.
    counts_by_day = F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", "count"))
    )
    dense_counts = (
        daily_counts.groupBy("region")
        .agg(counts_by_day.alias("by_day"))
        .select("region", "by_day", F.explode(calendar).alias("snapshot_date"))
        .select(
            "region",
            "snapshot_date",
            F.coalesce(F.try_element_at("by_day", "snapshot_date"), F.lit(0)).alias(
                "n_rows"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy("region")
        .orderBy("snapshot_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    status = (
        F.when(n_rows == 0, "missing")
        .when(n_rows * TOLERANCE_FACTOR < baseline, "low")
        .when((baseline > 0) & (n_rows > baseline * TOLERANCE_FACTOR), "high")
        .otherwise("ok")
    )
    with_baseline = dense_counts.withColumn(
        "usual_rows", F.percentile("n_rows", 0.5).over(baseline_window)
    )
    return with_baseline.withColumn("status", status)


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a region's snapshot is missing, incomplete or duplicated."""
    return compute_daily_coverage(read_input(spark, data_dir, "video_statistics"))
