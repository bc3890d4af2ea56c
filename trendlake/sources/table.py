"""File-based tables that are registered in the catalog and support crash-safe overwrites."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlake.operators.key_filter import split_by_keys
from trendlake.operators.ranking import upsert_rows
from trendlake.sources import catalog
from trendlake.sources.formats import FORMATS_BY_SUFFIX, PARQUET, FileFormat
from trendlake.sources.storage import Storage
from trendlake.sources.swap import WHOLE_TABLE, Swap, new_swap_folder

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")

# The last partition column of tables that support idempotent loads; see `Table.add`.
LOAD_ID = "load_id"

WriteCheck = Callable[[DataFrame], None]


def check_write_mode(mode: str) -> None:
    """Raise ValueError if `mode` is not one of `WRITE_MODES`."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )


def _partition_columns(data_file: str) -> tuple[str, ...]:
    return tuple(folder.partition("=")[0] for folder in data_file.split("/")[:-1])


def _collect_partitions(
    df: DataFrame, partition_cols: Sequence[str]
) -> list[tuple[str, ...]]:
    """Collect the distinct partition values, which are no more than the catalog holds once `df` is written."""
    counts_df = df.groupBy(
        *(F.coalesce(name, F.lit("")) for name in partition_cols)
    ).count()
    return [tuple(values) for *values, _ in counts_df.collect()]


@dataclass(frozen=True)
class Table:
    """A Hive-style dataset at `path`, registered in the catalog as `name`.

    Spark's built-in overwrite deletes before it writes, so a failure can lose data. This class
    stages new files next to the table and swaps them in only once they are complete.

    Concurrent writers are not supported. Partition columns are non-null strings. For an unregistered
    table, the schema is inferred from its Parquet files, falling back to `declared_schema`.
    """

    spark: SparkSession
    name: str
    path: str
    partition_by: tuple[str, ...] = ()
    file_format: FileFormat = PARQUET
    declared_schema: StructType | None = None

    @classmethod
    def found_at(cls, spark: SparkSession, name: str, path: str) -> "Table":
        """Return the table at `path`, inferring its partition columns and format from its files."""
        storage = Storage(spark, path)
        swap = Swap.pending(storage)
        data_file = swap.data_file if swap else storage.first_file()
        if data_file is None:
            raise FileNotFoundError(f"{name} has no files in {path}")
        file_format = FORMATS_BY_SUFFIX.get(data_file.rpartition(".")[2], PARQUET)
        return cls(spark, name, path, _partition_columns(data_file), file_format)

    def read(self) -> DataFrame:
        """Read the table through the catalog, registering it if needed."""
        if Swap.pending(self._storage):
            raise RuntimeError(
                f"{self.name} is being replaced; wait for its job or run it again"
            )
        if self._is_registered():
            self.spark.catalog.refreshTable(self.name)
        else:
            self.register()
        return self._restored(self.spark.table(self.name))

    def stored(self) -> DataFrame | None:
        """Complete any interrupted swap and return the existing rows, or None if there is no table.

        Intended for writers.
        """
        if swap := Swap.pending(self._storage):
            self._finish(swap)
            # Files that the swap left in place may not be registered in the catalog yet.
            if self.file_format == PARQUET and self._storage.entries():
                self.register()
        return self.read() if self._is_registered() or self._storage.entries() else None

    def write(
        self,
        df: DataFrame,
        mode: str = "append",
        *,
        rebalance: bool | None = None,
        check: WriteCheck | None = None,
    ) -> DataFrame:
        """Write `df`, register the table and return its full contents.

        'append' adds rows, 'overwrite' replaces the whole table, and 'overwrite_partitions' replaces
        only the partitions present in `df`. `rebalance` shuffles the data to avoid small files while
        still splitting large partitions across tasks; it is on by default for partitioned tables.
        `check` validates the staged data of an overwrite before it is swapped in, and can raise to
        keep the existing data.
        """
        check_write_mode(mode)
        df = self._prepared(df, rebalance, keeps_rows=mode != "overwrite")
        if mode == "append":
            self._save(df, self.path)
            self.register(df.schema)
        else:
            self._replace(
                df,
                replaces_all=mode == "overwrite" or not self.partition_by,
                check=check,
            )
        return self._restored(self.spark.table(self.name))

    def add(
        self,
        df: DataFrame,
        load_id: str | None = None,
        *,
        rebalance: bool | None = None,
    ) -> DataFrame:
        """Append rows. With a `load_id` the write is idempotent: it replaces any previous attempt at that load."""
        if load_id is None:
            return self.write(df, rebalance=rebalance)
        if self.partition_by[-1:] != (LOAD_ID,):
            raise ValueError(f"{self.name} is not partitioned by {LOAD_ID}")
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"The load id {load_id!r} is not made of letters, digits, '.', '-' and '_'"
            )
        df = self._prepared(
            df.withColumn(LOAD_ID, F.lit(load_id)), rebalance, keeps_rows=True
        )
        parent_depth = len(self.partition_by) - 1
        prefixes = (
            [f"{folder}/" for folder in self._storage.entries(depth=parent_depth)]
            if parent_depth
            else [""]
        )
        self._replace(df, also=[f"{prefix}{LOAD_ID}={load_id}" for prefix in prefixes])
        return self._restored(self.spark.table(self.name))

    def fold_loads(self) -> None:
        """Compact the numbered loads into one, excluding the latest because it may still be retried."""
        df = self.stored()
        folders = self._storage.entries(depth=len(self.partition_by))
        load_ids = [load_id for load_id in self.load_ids() if load_id.isdecimal()][:-1]
        if self.partition_by[-1:] == (LOAD_ID,) and len(load_ids) > 1:
            compacted_df = df.filter(F.col(LOAD_ID).isin(load_ids)).withColumn(
                LOAD_ID, F.lit(load_ids[-1])
            )
            replaced_folders = [
                folder for folder in folders if folder.rpartition("=")[2] in load_ids
            ]
            self._replace(
                compacted_df.hint("rebalance", *self.partition_by),
                also=replaced_folders,
            )

    def merge(
        self,
        incoming_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge on non-null `keys`, using `merge_fn(existing_df, incoming_df)` to compute the merged rows.

        Only the partitions present in `incoming_df` are read and rewritten. Existing rows ruled out
        by a Bloom filter of the incoming keys are copied without a shuffle. `merge_fn` receives the
        rest and must return unmatched rows unchanged. A failed merge is safe to retry if `merge_fn`
        ignores rows that it has already merged.
        """
        existing_df = self.stored()
        if existing_df is None or not self._storage.entries():
            return self.write(
                merge_fn(incoming_df.limit(0), incoming_df), "overwrite_partitions"
            )
        if not self.partition_by:
            return self.write(
                merge_fn(existing_df, incoming_df), "overwrite_partitions"
            )

        candidates_df, unmatched_df = split_by_keys(
            self.touched_by(incoming_df), incoming_df.select(*keys)
        )
        merged_df = (
            merge_fn(candidates_df, incoming_df)
            .hint("rebalance", *self.partition_by)
            .unionByName(unmatched_df)
        )
        return self.write(merged_df, "overwrite_partitions", rebalance=False)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert rows, replacing existing rows that have the same keys."""
        return self.merge(
            df,
            keys,
            lambda existing_df, incoming_df: upsert_rows(
                existing_df, incoming_df, keys
            ),
        )

    def touched_by(self, df: DataFrame) -> DataFrame:
        """Read the partitions that `df` maps to, matching on whichever partition columns it has."""
        partition_cols = [name for name in self.partition_by if name in df.columns]
        return self._rows_in(partition_cols, _collect_partitions(df, partition_cols))

    def register(self, schema: StructType | None = None) -> None:
        """Create the catalog entry, or update its columns and partitions."""
        schema = schema or self._discovered_schema()
        if self._is_registered():
            catalog.add_new_columns(self.spark, self.name, schema)
        else:
            data_file = self._storage.first_file()
            if data_file and _partition_columns(data_file) != self.partition_by:
                raise ValueError(
                    f"{self.name} is not partitioned by {self.partition_by}: it has {data_file}"
                )
            self._declare(self.name, self.path, schema)
        if self.partition_by and self._storage.exists():
            catalog.sync_partitions(self.spark, self.name)

    def manifest(self, *aggregates: Column) -> DataFrame:
        """Return the partition, path, size, row count and `aggregates` of each non-empty data file."""
        file_cols = [
            F.col("_metadata.file_path"),
            F.col("_metadata.file_size").alias("n_bytes"),
        ]
        return (
            self.read()
            .groupBy(*self.partition_by, *file_cols)
            .agg(F.count("*").alias("n_rows"), *aggregates)
        )

    def beside(self, suffix: str, partition_by: Sequence[str] = ()) -> "Table":
        """Return a companion Parquet table named `<name>_<suffix>`."""
        return Table(
            self.spark,
            f"{self.name}_{suffix}",
            f"{self.path}_{suffix}",
            tuple(partition_by),
        )

    def has_files(self) -> bool:
        """Return whether the table's folder has any non-hidden entries."""
        return bool(self._storage.entries())

    def load_ids(self) -> list[str]:
        """Return the sorted IDs of the non-empty loads."""
        folders = self._storage.entries(depth=len(self.partition_by))
        return sorted({folder.rpartition("=")[2] for folder in folders})

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def _declare(self, name: str, path: str, schema: StructType) -> None:
        catalog.create_table(
            self.spark, name, path, schema, self.partition_by, self.file_format
        )

    def _rows_in(
        self, partition_cols: Sequence[str], partitions: Collection[tuple[str, ...]]
    ) -> DataFrame:
        df = self.spark.table(self.name)
        # The metastore can only prune on single-column IN lists, so Spark filters the exact combinations.
        for name, values in zip(partition_cols, zip(*partitions)):
            in_values = F.col(name).isin(sorted(set(values)))
            df = df.filter(
                in_values | F.col(name).isNull() if "" in values else in_values
            )
        return self._restored(df).filter(
            F.concat_ws("/", *partition_cols).isin(list(map("/".join, partitions)))
        )

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _restored(self, df: DataFrame) -> DataFrame:
        # Spark writes '' to the default (null) partition and reads it back as null.
        return df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in self.partition_by}
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format.source).options(
            **self.file_format.read_options
        )

    def _discovered_schema(self) -> StructType:
        schema = self.declared_schema
        if schema is None or (self.file_format == PARQUET and self._storage.entries()):
            schema = self._reader().option("mergeSchema", "true").load(self.path).schema
        return StructType(
            [field for field in schema if field.name not in self.partition_by]
            + [StructField(name, StringType()) for name in self.partition_by]
        )

    def _prepared(
        self, df: DataFrame, rebalance: bool | None, keeps_rows: bool
    ) -> DataFrame:
        existing_df = self.stored()
        if existing_df is not None and keeps_rows:
            catalog.check_same_types(self.name, existing_df.schema, df.schema)
        if rebalance is None:
            rebalance = bool(self.partition_by)
        return df.hint("rebalance", *self.partition_by) if rebalance else df

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.format(self.file_format.source).partitionBy(
            *self.partition_by
        )
        writer.options(**self.file_format.write_options).mode("append").save(path)

    def _replace(
        self,
        df: DataFrame,
        *,
        replaces_all: bool = False,
        also: Sequence[str] = (),
        check: WriteCheck | None = None,
    ) -> None:
        """Stage `df` and swap it in, replacing the whole table or the partitions in `df` and `also`."""
        storage = self._storage
        swap_folder = new_swap_folder(self._storage)
        staging_path = f"{swap_folder}/new"
        self._save(df, f"{self.path}/{staging_path}")
        if check:
            check(
                self._restored(
                    self._reader().schema(df.schema).load(f"{self.path}/{staging_path}")
                )
            )
        if replaces_all:
            old_entries = [WHOLE_TABLE] if storage.exists() else []
            new_entries = [WHOLE_TABLE]
        else:
            new_entries = storage.entries(staging_path, len(self.partition_by))
            old_entries = sorted(filter(storage.exists, {*new_entries, *also}))
        data_file = storage.first_file(staging_path) or storage.first_file()
        swap = Swap(
            swap_folder,
            old_entries,
            new_entries,
            replaces_all,
            df.schema.jsonValue(),
            data_file,
        )
        swap.begin(storage)
        self._finish(swap)

    def _finish(self, swap: Swap) -> None:
        swap.move_files(self._storage)
        schema = StructType.fromJson(swap.schema)
        if swap.replaces_all or not self._is_registered():
            catalog.drop_external_table(self.spark, self.name, unless_like=schema)
            self.register(schema)
        else:
            # Update only the swapped partitions, so the cost does not grow with the number of previous loads.
            catalog.add_new_columns(self.spark, self.name, schema)
            catalog.change_partitions(
                self.spark, self.name, swap.new, set(swap.old) - set(swap.new)
            )
        swap.end(self._storage)
