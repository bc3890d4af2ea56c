"""Skew-resistant deduplication, ranks and medians that never shuffle a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import column

# Each value range is sorted in one task and spans about 1% of the magnitude of its values.
_RANGES_PER_DOUBLING = 64


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Keep the greatest row per key by `order_by` (nulls lowest) and append the aggregate `measures`.

    The remaining columns break ties, so the result is independent of row order. Using an aggregate
    lets Spark reduce hot keys before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*map(column, [*order_by, *tiebreakers]))).alias("_winner")
    grouped = df.groupBy(*keys).agg(max_row, *measures)
    output_columns = (
        column(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in df.columns
    )
    return grouped.select(*output_columns, *grouped.columns[len(keys) + 1 :])


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df` by `keys`. Each input is evaluated once."""
    combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
        updates_df.withColumn("_is_new", F.lit(True))
    )
    return deduplicate_by_max(combined_df, keys, ["_is_new"]).drop("_is_new")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based row number in `place`.

    For n up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its local top
    n before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def value_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_equal`, `n_smaller` and the group's `n_values` for each distinct number in a group.

    Nulls are excluded from these and counted only in their own `n_rows`. To avoid sorting a group
    in one task, values are bucketed into narrow ranges, sorted within each, and offset by the sizes
    of the lower ranges. There are at most a few thousand ranges.
    """
    numeric_value = F.col(value_col).cast("double")
    value_range = F.signum(numeric_value) * F.floor(
        F.log2(F.abs(numeric_value) + 1) * _RANGES_PER_DOUBLING
    )
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "n_equal", F.when(numeric_value.isNull(), 0).otherwise(F.col("n_rows"))
        )
        .withColumn("_range", value_range.cast("int"))
    )

    def sum_preceding(name: str, window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    group_window = Window.partitionBy(*keys)
    range_offsets = (
        counts.groupBy(*keys, "_range")
        .agg(F.sum("n_equal").alias("_size"))
        .select(
            *(F.col(name).alias(f"_of_{name}") for name in [*keys, "_range"]),
            sum_preceding("_size", group_window.orderBy("_range")).alias("_below"),
            F.sum("_size").over(group_window).alias("n_values"),
        )
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in [*keys, "_range"]
    ]
    n_smaller_in_range = sum_preceding(
        "n_equal", Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    return (
        counts.withColumn("_within", n_smaller_in_range)
        .join(range_offsets, join_condition)
        .select(
            *keys,
            value_col,
            "n_rows",
            "n_equal",
            (F.col("_below") + F.col("_within")).alias("n_smaller"),
            "n_values",
        )
    )


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater value. Nulls get a null rank."""
    n_greater = F.col("n_values") - F.col("n_smaller") - F.col("n_equal")
    ranks = value_rank_counts(df, [], value_col).select(
        value_col, (n_greater + 1).alias(output_col)
    )
    return df.join(ranks, value_col, "left")


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `n_rows` and the `median` of its non-null values, interpolated for even counts."""

    def value_at(position: Column) -> Column:
        offset = position - F.col("n_smaller")
        covers_position = (offset >= 0) & (offset < F.col("n_equal"))
        return F.max(F.when(covers_position, F.col(value_col).cast("double")))

    n = F.col("n_values")
    lower = value_at(F.shiftright(n - 1, 1))
    upper = value_at(F.shiftright(n, 1))
    return (
        value_rank_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), ((lower + upper) / 2).alias("median"))
    )
