"""Process each group's rows in order without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import broadcast_if_small, materialize

SEGMENT = "segment"


def split_large_groups(
    df: DataFrame, key: str, order_by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups with at most `max_rows` rows and larger groups (None if there are none).

    Both get a `segment` column. A small group is one segment. A large one is range-partitioned, sorted nulls
    first and split into segments of at most `max_rows`, whose IDs increase with `order_by` but have gaps.
    """
    group_sizes = df.groupBy(F.col(key).alias("_large")).count()
    large_keys = materialize(
        group_sizes.filter(F.col("count") > max_rows).drop("count")
    )
    single_segment_df = df.withColumn(SEGMENT, F.lit(0).cast("bigint"))
    if large_keys.isEmpty():
        return single_segment_df, None
    large_keys = broadcast_if_small(large_keys)
    join_condition = F.col(key).eqNullSafe(F.col("_large"))
    # Use the source partition ID as a tiebreaker, so that even identical rows spread across partitions.
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .join(large_keys, join_condition, "semi")
        .repartitionByRange(key, *order_by, "_origin")
        .sortWithinPartitions(key, *order_by)
        .drop("_origin")
    )
    segment_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(max_rows)
    )
    return single_segment_df.join(large_keys, join_condition, "anti"), materialize(
        sorted_df.withColumn(SEGMENT, segment_id)
    )


def with_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    max_rows: int = 100_000,
) -> DataFrame:
    """Number the rows of each non-null key from 1, like `row_number`. `df` should be materialized."""
    segment_row_number = (
        F.row_number()
        .over(Window.partitionBy(key, SEGMENT).orderBy(*order_by))
        .cast("bigint")
    )
    small_df, large_df = split_large_groups(df, key, order_by, max_rows)
    result = small_df.withColumn(output_col, segment_row_number)
    if large_df is not None:
        n_preceding = F.sum("count").over(
            Window.partitionBy(key).orderBy(SEGMENT)
        ) - F.col("count")
        offsets = (
            large_df.groupBy(key, SEGMENT)
            .count()
            .select(key, SEGMENT, n_preceding.alias(output_col))
        )
        numbered_df = large_df.join(offsets, [key, SEGMENT]).withColumn(
            output_col, F.col(output_col) + segment_row_number
        )
        result = result.unionByName(numbered_df)
    return result.drop(SEGMENT)
