"""Per-region statistics for every landed column, for users who query the landed files with SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.operators.naming import OVERFLOW
from trendlake.plans.cataloguing import crawl
from trendlake.session import Steps, broadcast_if_small
from trendlake.sources.lake import Lake
from trendlake.sources.landing_area import register_landed_texts

# Strings of at least this many bytes are compared by SHA-256 hash to keep them out of the shuffle.
_HASH_THRESHOLD_LENGTH = 64


def _encode_cell(name: Column, value: Column, column_type: Column) -> Column:
    """Encode a value of any type as a struct of column name, canonical string key and numeric value."""
    number = F.when(
        column_type.isin("bigint", "double"), value.try_cast("double") + 0.0
    )
    text = value.cast("string")
    distinct_key = (
        F.when(column_type == "bigint", value.try_cast("bigint").cast("string"))
        .when(column_type == "double", number.cast("string"))
        .when(column_type == "boolean", F.lower(text))
        .when(F.octet_length(text) >= _HASH_THRESHOLD_LENGTH, F.sha2(text, 256))
        .otherwise(text)
    )
    return F.struct(
        name.alias("column_name"),
        distinct_key.alias("identity"),
        number.alias("number"),
    )


def _unpivot_cells(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null value with its `region`, plus one unnamed marker row per record."""
    view_columns = columns.filter(F.col("view_column").isNotNull()).collect()
    view_cells = (
        _encode_cell(
            F.lit(row.column_name), column(row.view_column), F.lit(row.inferred_type)
        )
        for row in view_columns
    )
    row_marker = _encode_cell(F.lit(None).cast("string"), F.lit(""), F.lit("string"))
    cells = records.select("region", F.inline(F.array(row_marker, *view_cells)))
    if OVERFLOW in records.columns:
        overflow_df = records.select(
            "region", F.explode(OVERFLOW).alias("column_name", "text")
        )
        cell = _encode_cell(
            F.col("column_name"), F.nullif("text", F.lit("")), F.col("inferred_type")
        )
        typed_df = overflow_df.join(broadcast_if_small(columns), "column_name")
        cells = cells.unionByName(typed_df.select("region", F.inline(F.array(cell))))
    return cells.filter(F.col("identity").isNotNull())


def profile_landed_columns(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish a typed view that reads the landed files in place, and write statistics for every column.

    The `regional_landed` view reads the files in the region folders. Reruns pick up new files, new
    columns and widened types. `landed_column_statistics` gets one row per region and column.
    """
    lake = lake or Lake.scratch(spark)
    files_sql = f"SELECT * FROM {register_landed_texts(lake, data_dir)} WHERE region IS NOT NULL"
    columns = crawl(files_sql, lake, "regional_landed")
    cells = _unpivot_cells(spark.table(lake.name("regional_landed")), columns)
    with Steps() as steps:
        metrics = steps.store(
            cells.groupBy("region", "column_name").agg(
                F.count("*").alias("n_values"),
                F.count_distinct("identity").alias("n_distinct"),
                F.min("number").alias("min_number"),
                F.max("number").alias("max_number"),
            )
        )
        # Report every column for every region. Regions are catalog partitions, so they are few enough to collect.
        region_counts = (
            metrics.filter(F.col("column_name").isNull())
            .select("region", "n_values")
            .collect()
        )
        counts_map = F.create_map(
            *(F.lit(value) for row in region_counts for value in row)
        )
        region_columns = columns.select(
            F.explode(counts_map.cast("map<string, bigint>")).alias(
                "region", "n_records"
            ),
            "column_name",
            F.col("inferred_type").alias("column_type"),
        )
        stats_df = region_columns.join(
            metrics, ["region", "column_name"], "left"
        ).fillna(0, ["n_values", "n_distinct"])
        n_nulls = (F.col("n_records") - F.col("n_values")).alias("n_nulls")
        output_cols = (
            "region",
            "column_name",
            "column_type",
            n_nulls,
            "n_distinct",
            "min_number",
            "max_number",
        )
        return lake.table("landed_column_statistics").write(
            stats_df.select(*output_cols), "overwrite"
        )
