"""Land one file per run and region, named after the run, and maintain a manifest of the files.

A run's object key is derived from its latest response, so it may change when new responses arrive. Each
key is therefore recorded in `<manifest>_keys` before its file is written, and stays reserved for that run.
Even if a job is interrupted, a run has at most one file and the manifest lists only complete files.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.keys import build_landing_key
from trendlake.operators.csv_files import parse_valid_records
from trendlake.operators.joins import (
    INPUT_FILE,
    filter_by_files,
    join_lookup,
    filter_by_keys,
)
from trendlake.plans.extraction import (
    LINEAGE_COLUMNS,
    ItemParsingRule,
    filter_pages_by_region,
    build_landing_rows,
)
from trendlake.schemas import EXTRACTED_REGIONS, LANDING_COLUMNS
from trendlake.session import Steps
from trendlake.sources.bookmarks import index_input
from trendlake.sources.inputs import read_documents_with_input_file
from trendlake.sources.lake import Lake
from trendlake.sources.large_csv import read_csv_parts
from trendlake.sources.named_files import move_named_files, write_named_files
from trendlake.sources.pages import parse_pages
from trendlake.sources.table import LOAD_ID, Table

_RUN_KEY = ["run_id", "region_code"]


def _run_at() -> Column:
    return F.max("fetched_at").alias("run_at")


def _find_pending_runs(input_index: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Return the runs that have not been landed yet or have new responses."""
    runs = input_index.groupBy(*_RUN_KEY).agg(
        F.max("run_at").alias("run_at"), F.sum("n_rows").alias("n_responses")
    )
    if landed is None:
        return runs
    joined = runs.join(
        landed.select(*_RUN_KEY, F.col("n_responses").alias("n_landed")),
        _RUN_KEY,
        "left",
    )
    return joined.filter(F.col("n_responses") > F.coalesce("n_landed", F.lit(0))).drop(
        "n_landed"
    )


def _assign_object_keys(runs: DataFrame, reserved: DataFrame | None) -> DataFrame:
    """Assign each run its default object key, adding the run id as a suffix on collision.

    The unsuffixed key goes to the run that reserved it, or otherwise to the run with the smallest id.
    """
    runs = runs.withColumn(
        "object_key", build_landing_key(F.col("region_code"), F.col("run_at"))
    )
    claims = runs.select("object_key", F.lit(True).alias("is_new"), "run_id")
    if reserved is not None:
        claims = claims.union(reserved.select("object_key", F.lit(False), "run_id"))
    owners = claims.groupBy("object_key").agg(
        F.min(F.struct("is_new", "run_id"))["run_id"].alias("owner")
    )
    suffixed_key = F.regexp_replace(
        "object_key", F.lit(r"\.csv\z"), F.format_string("_%d.csv", "run_id")
    )
    resolved_key = F.when(
        F.col("owner") == F.col("run_id"), F.col("object_key")
    ).otherwise(suffixed_key)
    return (
        join_lookup(runs, owners, ["object_key"])
        .withColumn("object_key", resolved_key)
        .drop("owner")
    )


def _unpublish_runs(
    runs: DataFrame, reserved: DataFrame, folder: str, manifest: Table
) -> None:
    """Remove the runs from the manifest and move their existing files to `<folder>_retired`."""
    landed = manifest.stored()
    if landed is not None and not landed.join(runs, _RUN_KEY, "semi").isEmpty():
        manifest.write(
            landed.join(runs, _RUN_KEY, "anti").select(*landed.columns),
            "overwrite",
            rebalance=True,
        )
    stale_keys = reserved.join(runs, _RUN_KEY, "semi").select("object_key").distinct()
    move_named_files(stale_keys, folder, f"{folder}_retired/{uuid4().hex}")


def _to_csv_line() -> Column:
    """Format a landing row as a CSV line. Cleaned values have no quotes or line feeds, so few need quoting."""
    values = (F.col(name) for name in LANDING_COLUMNS)
    fields = (
        F.when(value.rlike("[,\r]"), F.concat(F.lit('"'), value, F.lit('"'))).otherwise(
            value
        )
        for value in values
    )
    return F.concat(F.concat_ws(",", *fields), F.lit("\r\n"))


def _write_files(runs: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """Write the runs' files, then read them back and return row and video counts for those with records."""
    rows = build_landing_rows(pages, ItemParsingRule(boolean_ids=False), keep=_RUN_KEY)
    records = join_lookup(rows, runs.select(*_RUN_KEY, "object_key"), _RUN_KEY).select(
        "object_key",
        F.struct(*LINEAGE_COLUMNS).alias("place"),
        _to_csv_line().alias("text"),
    )
    headers = runs.select(
        "object_key", F.lit(",".join(LANDING_COLUMNS) + "\r\n").alias("text")
    )
    files = write_named_files(
        headers.unionByName(records, allowMissingColumns=True), folder
    )
    return (
        parse_valid_records(read_csv_parts(files, folder), ["video_id"])
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("video_id").alias("n_videos")
        )
    )


def land_runs(
    pages: DataFrame, folder: str, manifest: Table, input_index: DataFrame | None = None
) -> DataFrame:
    """Land a file for each run and region that is new or has new responses, and return the full manifest.

    `input_index` holds the `n_rows` and latest `run_at` per run and `input_file`, so that only files with
    pages of pending runs are read. Without it, the keys of all pages are scanned.
    Superseded files are kept under `<folder>_retired`.
    """
    if input_index is None:
        input_index = pages.groupBy(INPUT_FILE, *_RUN_KEY).agg(
            F.count("*").alias("n_rows"), _run_at()
        )
    keys_table = manifest.beside("keys")
    reserved = keys_table.stored()
    with Steps() as steps:
        runs = steps.store(
            _assign_object_keys(
                _find_pending_runs(input_index, manifest.stored()), reserved
            )
        )
        if manifest.has_files() and runs.isEmpty():
            return manifest.read()
        if reserved is not None:
            _unpublish_runs(runs, reserved, folder, manifest)
        keys_table.write(runs.select(*_RUN_KEY, "object_key"))
        pages = filter_by_files(pages, input_index.join(runs, _RUN_KEY, "semi")).drop(
            INPUT_FILE
        )
        pages = filter_by_keys(pages, runs.select(*_RUN_KEY))
        failure_counts = (
            parse_pages(pages)
            .groupBy(*_RUN_KEY)
            .agg(F.count_if(~F.col("is_usable")).alias("n_failed"))
        )
        run_stats = runs.join(failure_counts, _RUN_KEY).join(
            _write_files(runs, pages, folder), "object_key", "left"
        )
        return manifest.write(
            run_stats.fillna(0).withColumn("region", F.lower("region_code")),
            rebalance=True,
        )


def land_run_files(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = EXTRACTED_REGIONS,
) -> DataFrame:
    """Land one CSV file per run and region under `landing_files`, and return the manifest of all runs."""
    lake = lake or Lake.scratch(spark)
    index_table = lake.table("run_manifest_inputs", [LOAD_ID])
    input_index = filter_pages_by_region(
        index_input(index_table, data_dir, "chart_pages", _RUN_KEY, _run_at()), regions
    )
    pages = filter_pages_by_region(
        read_documents_with_input_file(spark, data_dir, "chart_pages"), regions
    )
    manifest = land_runs(
        pages, f"{lake.root}/landing_files", lake.table("run_manifest"), input_index
    )
    return manifest.select(
        "run_id", "region", "run_at", "object_key", "n_failed", "n_rows", "n_videos"
    )
