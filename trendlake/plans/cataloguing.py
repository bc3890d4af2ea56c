"""Keep the catalog's columns and partitions in sync with the landed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.casts import (
    BOOLEAN_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from trendlake.functions.columns import quote_name
from trendlake.functions.csv import build_valid_records_sql
from trendlake.functions.keys import key_run_time
from trendlake.operators.csv_files import explode_csv_cells, split_csv_files
from trendlake.operators.joins import filter_by_keys
from trendlake.operators.naming import (
    OVERFLOW,
    select_fields_within_limit,
    assign_column_names,
    rank_fields,
)
from trendlake.plans.landing import with_region
from trendlake.schemas import LANDING_COLUMNS
from trendlake.session import ensure_parallelism, create_literal_df
from trendlake.sources import catalog
from trendlake.sources.lake import Lake
from trendlake.sources.landing_area import register_landed_texts, list_landed_files
from trendlake.sources.ledger import Ledger
from trendlake.sources.table import LOAD_ID, Table

# A file is late if it lands more than this interval after its run time.
LATE_AFTER = "INTERVAL 1 HOUR"

# Candidate types for schema inference, in order of precedence.
INFERRED_TYPES = ("bigint", "double", "boolean")

_LINEAGE_COLUMNS = ("object_key", "region")


def _profile_columns(files: DataFrame) -> DataFrame:
    """Count the files, non-empty values and values matching each candidate type, per header name."""
    text = F.col("text")
    type_checks = {
        "bigint": is_full_match(text, INTEGER_PATTERN)
        & text.try_cast("bigint").isNotNull(),
        "double": is_full_match(text, DECIMAL_PATTERN),
        "boolean": is_full_match(text, BOOLEAN_PATTERN),
    }
    return (
        explode_csv_cells(split_csv_files(files.select("csv_text")))
        .groupBy(F.col("name").alias("column_name"))
        .agg(
            F.count_if(text.isNull()).alias("n_files"),
            F.count_if(text != "").alias("n_values"),
            *(
                F.count_if(type_checks[data_type]).alias(f"n_{data_type}")
                for data_type in INFERRED_TYPES
            ),
            F.min("width").alias("width"),
        )
    )


def _infer_column_types(profiles: DataFrame) -> DataFrame:
    """Combine the profiles of all crawls and give each column the first type that matches all its values."""
    n_values = F.sum("n_values")
    inferred_type = F.when(n_values == 0, "string")
    for data_type in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            F.sum(f"n_{data_type}") == n_values, data_type
        )
    return profiles.groupBy("column_name").agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum("n_files").alias("n_files"),
        n_values.alias("n_values"),
        F.min("width").alias("width"),
    )


def _publish_view(
    files_sql: str, column_types: DataFrame, view: str, columns_table: Table
) -> DataFrame:
    """Create the typed view, preserving existing header-to-column mappings, and write its column metadata."""
    spark = columns_table.spark
    existing = columns_table.stored()
    existing_names = (
        {}
        if existing is None
        else dict(existing.select("column_name", "view_column").dropna().collect())
    )
    required = {*LANDING_COLUMNS, *existing_names}
    candidates = column_types.withColumnRenamed("n_files", "n")
    ranked = rank_fields(candidates, F.col("column_name").isin(*required).desc())
    selected = select_fields_within_limit(
        ranked, lambda field: field.column_name in required, len(existing_names)
    )
    types = {field.column_name: field.inferred_type for field in selected}
    ordered = [
        name
        for name in dict.fromkeys([*LANDING_COLUMNS, *sorted(types)])
        if name in types
    ]
    new_names = {name: name for name in ordered if name not in existing_names}
    names = existing_names | assign_column_names(
        new_names, reserved=[*_LINEAGE_COLUMNS, OVERFLOW, *existing_names.values()]
    )

    overflow_col = None if len(selected) == len(ranked) else OVERFLOW
    records_sql = build_valid_records_sql(
        files_sql,
        {name: names[name] for name in ordered},
        _LINEAGE_COLUMNS,
        overflow_col,
    )
    casts = {
        names[n]: f"try_cast(nullif({quote_name(names[n])}, '') AS {types[n]})"
        for n in ordered
    }
    catalog.create_view(
        spark,
        view,
        f"({records_sql})",
        casts | {n: n for n in (overflow_col, *_LINEAGE_COLUMNS) if n},
    )
    mapping = [{"column_name": name, "view_column": names[name]} for name in ordered]
    mapping = create_literal_df(
        spark, mapping, "column_name string, view_column string"
    )
    return columns_table.write(
        column_types.drop("width").join(mapping, "column_name", "left"), "overwrite"
    )


def crawl(files_sql: str, lake: Lake, view: str = "landed") -> DataFrame:
    """Infer the schema of the landed files selected by `files_sql` and publish a typed view over them.

    The view reads the files in place and maps each by its own header, so no data is copied and widening a
    type changes only the view. The crawl is incremental and opens only new files. Columns beyond the view's
    column limit become keys of its `overflow` map. Returns the `<view>_columns` table.
    """
    ledger = Ledger(lake, f"{view}_inventory", by=["region"])
    load_id = ledger.next_load_id()
    new_files = ledger.unseen(ensure_parallelism(lake.spark.sql(files_sql)), load_id)
    profiles = lake.table(f"{view}_profile", [LOAD_ID]).add(
        _profile_columns(new_files), load_id
    )
    columns = _publish_view(
        files_sql,
        _infer_column_types(profiles),
        lake.name(view),
        lake.table(f"{view}_columns"),
    )
    ledger.record(new_files, load_id)
    return columns


def crawl_landing_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Infer the schema of the landed files and keep their partitioned catalog table up to date."""
    lake = lake or Lake.scratch(spark)
    return crawl(f"SELECT * FROM {register_landed_texts(lake, data_dir)}", lake).drop(
        "view_column"
    )


def register_partitions(files: DataFrame, inventory: Table) -> DataFrame:
    """Add the files in the region folders to an inventory table with one catalog partition per folder.

    Files already in the inventory are skipped. Returns freshness metrics for each partition.
    """
    inventory_df = inventory.stored()
    if inventory_df is not None:
        files = filter_by_keys(
            files, files.select("object_key").join(inventory_df, "object_key", "anti")
        )
    entries = with_region(files).filter(F.col("region").isNotNull())
    run_at = key_run_time(F.col("object_key")).alias("run_at")
    inventory_df = inventory.write(
        entries.select("object_key", "n_bytes", run_at, "landed_at", "region")
    )
    return inventory_df.groupBy("region").agg(
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
        F.count_if(F.col("landed_at") > F.col("run_at") + F.expr(LATE_AFTER)).alias(
            "n_late_files"
        ),
        F.max("landed_at").alias("last_landed_at"),
    )


def register_landing_partitions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Discover the landing area's region folders, register them as partitions and report their freshness."""
    inventory = (lake or Lake.scratch(spark)).table("landing_inventory", ["region"])
    return register_partitions(list_landed_files(spark, data_dir), inventory)
