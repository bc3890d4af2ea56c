"""Normalize JSON documents into a flat table with schema evolution."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.columns import quote_name
from trendlake.functions.json import is_json_object, json_bigint
from trendlake.operators.flatten import (
    FlatLayout,
    discover_leaves,
    flatten,
    leaf_column,
    explode_leaves,
    too_wide_records,
    overflow_leaves,
)
from trendlake.operators.naming import OVERFLOW, columns_by_source
from trendlake.session import materialize, run_concurrently
from trendlake.sources import catalog
from trendlake.sources.documents import (
    find_invalid_documents,
    explode_items,
    parsed_documents,
)
from trendlake.sources.inputs import read_documents, split_by_arrival
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import Ledger
from trendlake.sources.table import LOAD_ID, Table

logger = logging.getLogger(__name__)

# Fields of the normalized table returned by `normalize_dimension_documents`.
PREVIEW_PATHS = (
    "id",
    "etag",
    "snippet.title",
    "snippet.assignable",
    "snippet.localized.title",
    "snippet.audience.age.min",
)

# SQL type that the typed view casts each `column_type` to.
_SQL_TYPES = {
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "string": "string",
}


# A double represents every integer up to this magnitude exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class NormalizeResult:
    """Inputs and outputs of one `normalize` run. `files` lists the `file_path` of each data file written."""

    table: Table
    files: DataFrame
    documents: DataFrame
    layout: FlatLayout


def _object_items(parsed: DataFrame) -> DataFrame:
    return explode_items(parsed).filter(is_json_object(F.col("item")))


def _distinct_file_paths(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path")).distinct()


def normalize(
    documents: DataFrame,
    target: Table,
    error_table: Table,
    mode: str = "append",
    load_id: str | None = None,
) -> NormalizeResult:
    """Write one flat row per object in the documents' `items`, and record invalid documents in `error_table`.

    Document bodies are read and parsed once. New fields become new columns; fields beyond the column
    limit are written as rows of `<target>_overflow` and their documents are reported in `error_table`.
    With a `load_id`, the rows replace those from any earlier attempt at the same load.
    """
    parsed = materialize(parsed_documents(documents))
    items = _object_items(parsed)
    stored = target.stored()
    existing_schema = (
        stored.schema if stored is not None and mode != "overwrite" else None
    )
    layout = discover_leaves(items, "item", PREVIEW_PATHS, existing_schema)
    flattened = flatten(
        items, "item", layout, existing=existing_schema, reserved=[LOAD_ID]
    )
    errors = find_invalid_documents(parsed)
    overflow_table = target.beside(OVERFLOW, target.partition_by)

    def write_side_output(table: Table, df: DataFrame) -> None:
        if load_id is None:
            table.write(df, mode, rebalance=True)
        else:
            table.add(df, load_id)

    if not layout.is_complete or overflow_table.has_files():
        overflow_rows = overflow_leaves(
            items, "item", layout, ["object_key", "item_no"]
        )
        errors = errors.unionByName(too_wide_records(overflow_rows, ["object_key"]))
        write_side_output(overflow_table, overflow_rows)

    def write_items() -> DataFrame:
        if load_id is not None:
            return _distinct_file_paths(
                target.add(flattened, load_id).filter(F.col(LOAD_ID) == load_id)
            )
        existing_files = (
            materialize(_distinct_file_paths(stored)) if existing_schema else None
        )
        files = _distinct_file_paths(target.write(flattened, mode))
        return (
            files.join(existing_files, "file_path", "anti")
            if existing_schema
            else files
        )

    files, _ = run_concurrently(
        target.spark, write_items, lambda: write_side_output(error_table, errors)
    )
    logger.info(
        "Wrote %d fields to %s at %s", len(layout.leaves), target.name, target.path
    )
    return NormalizeResult(target, files, parsed, layout)


def select_preview_fields(normalized: DataFrame, paths: tuple[str, ...]) -> DataFrame:
    """Select the lineage columns and the scalars at the given dotted paths. Unknown paths yield null."""
    fields = (
        leaf_column(normalized, path).alias(path.replace(".", "_")) for path in paths
    )
    return normalized.select("object_key", "item_no", *fields)


def normalize_dimension_documents(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    table: str = "dimension_items",
    mode: str = "append",
) -> DataFrame:
    """Flatten the landed documents into a registered Parquet table and return its preview fields."""
    lake = lake or Lake.scratch(spark)
    documents = read_documents(spark, data_dir, "dimension_docs")
    result = normalize(
        documents, lake.table(table), lake.table(f"{table}_problems"), mode
    )
    return select_preview_fields(result.table.read(), PREVIEW_PATHS)


def _profile_fields(result: NormalizeResult) -> DataFrame:
    """Profile each field of one load: leaves mapped to columns, JSON types, counts and first arrival time."""
    items = _object_items(result.documents)
    lineage_cols = ["object_key", "landed_at"]
    leaf_values = explode_leaves(items, "item", result.layout.depth, lineage_cols)
    is_large_long = (F.col("kind") == "long") & ~json_bigint(F.col("node")).between(
        -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
    )
    return (
        leaf_values.join(result.layout.as_rows(items), ["path", "is_array"], "left")
        .groupBy(F.array_join("path", ".").alias("field_path"))
        .agg(
            F.collect_set("source").alias("sources"),
            F.collect_set("kind").alias("kinds"),
            F.bool_or(is_large_long).alias("has_large_long"),
            F.count_distinct("object_key").alias("n_docs"),
            F.count("*").alias("n_values"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def _compute_schema_drift(profiles: DataFrame) -> DataFrame:
    """Merge the profiles of all loads and widen each field's type to cover all its observed JSON types."""

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))

    json_types = F.array_join(union_arrays("kinds"), ",")
    column_type = (
        F.when(~json_types.contains(","), json_types)
        .when((json_types == "double,long") & ~F.bool_or("has_large_long"), "double")
        .otherwise("string")
    )
    return profiles.groupBy("field_path").agg(
        json_types.alias("json_types"),
        column_type.alias("column_type"),
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_values").alias("n_values"),
        F.min("first_landed_at").alias("first_landed_at"),
        union_arrays("sources").alias("sources"),
    )


def _publish_typed_view(lake: Lake, text_table: Table, drift: DataFrame) -> None:
    stored = text_table.read()
    stored_types = dict(stored.dtypes)
    source_to_column = columns_by_source(stored.schema)
    view_exprs = {name: name for name in ("object_key", "landed_at", "item_no")}
    fields = (
        drift.filter(F.size("sources") > 0).select("sources", "column_type").collect()
    )
    for columns, column_type in sorted(
        (sorted(map(source_to_column.get, sources)), dtype) for sources, dtype in fields
    ):
        if column_type == "array":
            view_exprs[columns[0]] = f"coalesce({', '.join(map(quote_name, columns))})"
            continue
        string_exprs = (
            (
                quote_name(name)
                if stored_types[name] == "string"
                else f"to_json({quote_name(name)})"
            )
            for name in columns
        )
        view_exprs[columns[0]] = (
            f"CAST(coalesce({', '.join(string_exprs)}) AS {_SQL_TYPES[column_type]})"
        )
    catalog.create_view(
        lake.spark, lake.name("dimension_fields"), text_table.name, view_exprs
    )


def load_with_schema_evolution(loads: list[DataFrame], lake: Lake) -> DataFrame:
    """Append the unprocessed documents of each load and return the cumulative schema drift report.

    The `dimension_text` table stores every scalar as its original text, and columns are only ever added.
    The `dimension_fields` view casts each field to the narrowest type that fits all its values, so
    type widening is lossless and rewrites no files.
    """
    ledger = Ledger(lake, "evolved_documents")
    text_table, profile_table, error_table = (
        lake.table(name, [LOAD_ID])
        for name in ("dimension_text", "dimension_profile", "dimension_problems")
    )
    for documents in loads:
        load_id = ledger.next_load_id()
        new_documents = ledger.unseen(documents, load_id)
        result = normalize(new_documents, text_table, error_table, load_id=load_id)
        profile_table.add(_profile_fields(result), load_id)
        ledger.record(result.documents, load_id)
    drift = _compute_schema_drift(profile_table.read())
    _publish_typed_view(lake, text_table, drift)
    return drift.drop("sources")


def evolve_dimension_schema(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, n_loads: int = 2
) -> DataFrame:
    """Load the documents in arrival order with schema evolution and report the schema drift."""
    documents = read_documents(spark, data_dir, "dimension_docs")
    return load_with_schema_evolution(
        split_by_arrival(documents, "landed_at", n_loads), lake or Lake.scratch(spark)
    )
