"""Write the statistics as tables: write modes, file manifests and compaction."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.plans.cleansing import to_history_schema, filter_regions
from trendlake.session import materialize, estimate_row_bytes, run_concurrently
from trendlake.sources.clustering import Clustering
from trendlake.sources.formats import PARQUET
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.releases import LAYER_COLUMN, ReleasedTable
from trendlake.sources.table import WRITE_MODES, Table, check_write_mode

# Target number of input bytes that compaction merges into one output file.
COMPACTED_FILE_BYTES = 256 << 20

# Each output file is written by one task, and its rows may be many times larger once decompressed. Such
# partitions are split into more files, up to one file per this many on-disk bytes.
MAX_UNSPLIT_BYTES = 64 << 20


def write_batch(
    existing: DataFrame, batch: DataFrame, target: ReleasedTable, mode: str
) -> DataFrame:
    """Write `existing`, then `batch` in `mode`, and count the resulting old and new rows per region."""
    target.write(
        existing.withColumn("is_new", F.lit(False)), "overwrite", rebalance=False
    )
    written = target.write(batch.withColumn("is_new", F.lit(True)), mode)
    counts = written.groupBy("region").agg(
        F.count_if(~F.col("is_new")).alias("n_old_rows"),
        F.count_if("is_new").alias("n_new_rows"),
        F.count_distinct("video_id").alias("n_videos"),
    )
    return counts.select(F.lit(mode).alias("write_mode"), "*")


def write_with_modes(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    modes: Sequence[str] = WRITE_MODES,
) -> DataFrame:
    """Write the newly landed rows to a copy of the history in each write mode, and return the row counts.

    Each write is a release: no folder is renamed, readers never miss a region, and it can be rolled back.
    """
    for mode in modes:
        check_write_mode(mode)
    lake = lake or Lake.scratch(spark)
    history = read_input(spark, data_dir, "video_statistics")
    batch = to_history_schema(
        filter_regions(read_input(spark, data_dir, "raw_statistics"))
    )
    targets = {
        mode: ReleasedTable(lake, f"statistics_after_{mode}", ["region", LAYER_COLUMN])
        for mode in modes
    }
    writes = (
        partial(write_batch, history, batch, target, mode)
        for mode, target in targets.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *writes))


def write_with_manifest(
    statistics: DataFrame, target: Table, manifest: Table
) -> DataFrame:
    """Write the rows and one manifest entry per data file, and return the totals per region."""
    target.write(statistics, "overwrite", rebalance=False)
    file_stats = target.manifest(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        manifest.write(file_stats, "overwrite")
        .groupBy("region")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def write_manifest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the statistics as a partitioned table and summarize the files and rows written."""
    lake = lake or Lake.scratch(spark)
    return write_with_manifest(
        read_input(spark, data_dir, "video_statistics"),
        lake.table("published_statistics", ["region"]),
        lake.table("published_statistics_manifest"),
    )


def compact(
    table: Table,
    file_bytes: int = COMPACTED_FILE_BYTES,
    clustering: Clustering | None = None,
    unsplit_bytes: int = MAX_UNSPLIT_BYTES,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compact each partition that has more files than its size requires, leaving the data unchanged.

    Each output file holds at most `file_bytes` of input files. If its input exceeds `unsplit_bytes`, its
    uncompressed size must also fit within `file_bytes`.

    With `clustering`, every partition is rewritten in clustering order. The new files replace the old ones
    only if the row counts match, and an interrupted run loses no data. Returns each partition's `n_rows`,
    `files_before` and `files_after`, plus the `measures` aggregated over its rows after compaction.
    """
    partition_cols = list(table.partition_by)
    stored_df = table.stored()
    if stored_df is None or not partition_cols or table.file_format != PARQUET:
        raise ValueError(f"{table.name} is not a stored, partitioned Parquet table")
    disk_bytes, raw_bytes = F.sum("n_bytes"), F.sum("_inflated")
    files_by_size = F.greatest(
        disk_bytes / file_bytes,
        F.least(raw_bytes / file_bytes, disk_bytes / unsplit_bytes),
    )
    target_files = F.least(F.ceil(files_by_size), F.count("*"))
    stats_before = materialize(
        table.manifest(F.sum(estimate_row_bytes(stored_df.schema)).alias("_inflated"))
        .groupBy(*partition_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("files_before"),
            target_files.alias("_files"),
        )
    )
    is_fragmented = (
        F.lit(True) if clustering else F.col("_files") < F.col("files_before")
    )
    fragmented, stats_after = stats_before.filter(is_fragmented), None

    def compute_partition_stats(df: DataFrame) -> DataFrame:
        file_count = F.count_if(F.col("_metadata.row_index") == 0).alias("files_after")
        return df.groupBy(*partition_cols).agg(
            F.count("*").alias("n_rewritten"), file_count, *measures
        )

    def validate_row_counts(rewritten: DataFrame) -> None:
        # Collect the statistics while validating the new files, to avoid a second table scan.
        nonlocal stats_after
        stats_after = materialize(compute_partition_stats(rewritten))
        joined = fragmented.join(
            stats_after.select(*partition_cols, "n_rewritten"), partition_cols, "full"
        )
        if not joined.filter(~F.equal_null("n_rows", "n_rewritten")).isEmpty():
            raise RuntimeError(
                f"Compacting {table.name} changed its row counts; it was left as it is"
            )

    output_files = F.when(is_fragmented, F.col("_files"))
    n_files, n_skipped = stats_before.agg(
        F.sum(output_files), F.count_if(~is_fragmented)
    ).first()
    if not n_files and measures:
        return stats_before.join(
            compute_partition_stats(stored_df), partition_cols
        ).drop("_files", "n_rewritten")
    if not n_files:
        return stats_before.drop("_files").withColumn(
            "files_after", F.col("files_before")
        )
    if clustering:
        clustering.write(
            table, stored_df, "overwrite_partitions", n_files, validate_row_counts
        )
    else:
        # Hash the source file and row index to spread rows evenly and stay deterministic on task retries.
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        # Number the output files consecutively, as hash partitioning would assign several to one task.
        file_offset = F.sum("_files").over(Window.orderBy(*partition_cols)) - F.col(
            "_files"
        )
        hashed = (
            table.touched_by(fragmented)
            .withColumn("_place", row_hash)
            .join(
                F.broadcast(
                    fragmented.select(
                        *partition_cols, "_files", file_offset.alias("_first")
                    )
                ),
                partition_cols,
            )
        )
        partition_id = F.col("_first") + F.pmod("_place", "_files")
        repartitioned = hashed.repartitionById(n_files, partition_id.cast("int"))
        table.write(
            repartitioned.select(*stored_df.columns),
            "overwrite_partitions",
            rebalance=False,
            check=validate_row_counts,
        )
    if n_skipped and measures:
        stats_after = stats_after.unionByName(
            compute_partition_stats(
                table.touched_by(stats_before.filter(~is_fragmented))
            )
        )
    report = stats_before.join(stats_after, partition_cols, "left").drop(
        "_files", "n_rewritten"
    )
    return report.withColumn("files_after", F.coalesce("files_after", "files_before"))


def compact_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    order: Sequence[str] = (),
    filters: Sequence[str] = (),
) -> DataFrame:
    """Compact a partitioned Parquet table that has been fragmented by many small appends.

    Loads appended by a stream are merged first. If `order` is given, rows are clustered by those columns,
    with Bloom filters on the `filters` columns, so that lookups on either can skip most of the table.
    """
    target = lake.stored_table(table)
    if target.file_format == PARQUET and target.partition_by:
        target.fold_loads()
    return compact(target, clustering=Clustering(order, filters) if order else None)
