"""Jobs that convert and audit landed CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.csv import split_csv_fields, is_valid_record
from trendlake.functions.keys import extract_key_region
from trendlake.operators.csv_files import explode_records, split_csv_files
from trendlake.operators.joins import join_lookup
from trendlake.plans.cleansing import cleanse
from trendlake.plans.extraction import restore_empty_strings
from trendlake.schemas import CLEANSED_REGIONS, CLEANSED_TYPES, LANDING_COLUMNS
from trendlake.session import Steps, materialize
from trendlake.sources.inputs import is_object_input, read_documents
from trendlake.sources.lake import Lake
from trendlake.sources.large_csv import (
    RANGE_BYTES,
    fingerprint_files,
    list_csv_files,
    read_csv_parts,
)
from trendlake.sources.routed import ROUTE_COLUMN, Route, write_routed


def with_region(files: DataFrame) -> DataFrame:
    """Add a `region` column parsed from the file path, or null if the file is not in a region folder."""
    return files.withColumn("region", extract_key_region(F.col("object_key")))


def convert_files(split_files: DataFrame, lake: Lake) -> DataFrame:
    """Cast and write valid records partitioned by region, and quarantine malformed ones, in a single pass."""
    records = restore_empty_strings(
        explode_records(with_region(split_files), LANDING_COLUMNS)
    )
    lineage_cols = [
        name
        for name in ("object_key", "offset", "record_no", "record")
        if name in records.columns
    ]
    typed = cleanse(records, keep=[*lineage_cols, "is_whole"]).hint(
        "rebalance", "region"
    )
    valid_route = Route("converted_statistics", list(CLEANSED_TYPES))
    invalid_route = Route("bad_records", lineage_cols)
    return write_routed(
        typed,
        F.col("is_whole"),
        valid_route,
        invalid_route,
        lake.table("conversion", [ROUTE_COLUMN, "region"]),
    )[0]


def landing_csv_to_parquet(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Convert the landed files of the given regions to typed Parquet, matching columns by header.

    Raw files are read in byte ranges, so they can be any size. Compressed files are also supported.
    """
    lake = lake or Lake.scratch(spark)
    region_filter = F.lit(False)
    for region in regions:
        region_filter |= F.col("object_key").startswith(f"region={region}/")
    if is_object_input(spark, data_dir, "landing_files"):
        folder = f"{data_dir}/landing_files"
        split_files = read_csv_parts(
            list_csv_files(spark, folder).filter(region_filter), folder
        )
    else:
        split_files = split_csv_files(
            read_documents(spark, data_dir, "landing_files").filter(region_filter)
        )
    return convert_files(split_files, lake)


def _record_count_exprs() -> dict[str, Column]:
    valid_records = F.filter(
        "records",
        lambda record: is_valid_record(split_csv_fields(record), F.size("header")),
    )
    return {
        "n_good": F.size(valid_records).cast("bigint"),
        "n_records": F.size("records"),
    }


def _build_audit_results(files: DataFrame) -> DataFrame:
    """Build one audit row per file from its `header`, `digest`, `n_good` and `n_records`."""
    header = F.col("header")
    expected = F.lit(list(LANDING_COLUMNS))
    n_missing = F.size(F.array_except(expected, header))
    status = (
        F.when(F.size(header) == 0, "empty")
        .when(header == expected, "expected")
        .when((n_missing == 0) & (F.size(header) == len(LANDING_COLUMNS)), "reordered")
        .otherwise("different")
    )
    file_stats = files.select(
        "object_key",
        "digest",
        status.alias("header_status"),
        n_missing.alias("n_missing"),
        F.size(F.filter(header, lambda name: ~name.isin(*LANDING_COLUMNS))).alias(
            "n_unknown"
        ),
        "n_good",
        "n_records",
    )

    # Materialize so that duplicate detection shuffles one small row per file and does not reread the text.
    audited = materialize(file_stats)
    originals = (
        audited.filter(F.col("n_good") > 0)
        .groupBy("digest")
        .agg(F.min("object_key").alias("original"), F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
    )
    is_duplicate = F.col("original") != F.col("object_key")
    return join_lookup(audited, originals, ["digest"], "left").select(
        "object_key",
        "header_status",
        "n_missing",
        "n_unknown",
        "n_good",
        (F.col("n_records") - F.col("n_good")).alias("n_bad"),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's header status, valid and invalid record counts, and the file it duplicates, if any."""
    hashed_files = files.select(
        "object_key", "csv_text", F.sha2("csv_text", 256).alias("digest")
    )
    return _build_audit_results(
        split_csv_files(hashed_files).withColumns(_record_count_exprs())
    )


def audit_folder(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Run the same checks as `audit_files` on raw files, reading byte ranges to support any file size.

    Compressed files are compared by their decompressed content, so they can duplicate uncompressed files.
    """
    with Steps() as steps:
        files = steps.store(list_csv_files(spark, folder))
        parts = read_csv_parts(files, folder, range_bytes).filter(
            ~F.col("is_continued")
        )
        sum_exprs = (
            F.sum(expr).alias(name) for name, expr in _record_count_exprs().items()
        )
        counts = parts.groupBy("object_key").agg(*sum_exprs)
        fingerprints = fingerprint_files(files, folder, range_bytes)
        file_stats = (
            files.join(fingerprints, "object_key", "left")
            .join(counts, "object_key", "left")
            .fillna(0)
        )
        header = F.coalesce("header", F.array().cast("array<string>"))
        n_records = F.when(F.col("is_all_header"), 0).otherwise(F.col("n_records"))
        return _build_audit_results(
            file_stats.withColumns({"header": header, "n_records": n_records})
        )


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed files against the 16-column schema and flag malformed, empty and duplicate files."""
    if is_object_input(spark, data_dir, "landing_files"):
        return audit_folder(spark, f"{data_dir}/landing_files")
    return audit_files(read_documents(spark, data_dir, "landing_files"))
