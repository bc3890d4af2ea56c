"""Publish a partitioned table by updating partition locations in the catalog, without moving data files.

Object stores rename by copying, and a partition is missing between the two renames of a swap. Here each
write goes to its own immutable folder instead. A release is a list of such folders, one per partition,
and is published with one catalog update per changed partition. Readers always see a complete partition,
old or new, and in-flight reads are unaffected. Earlier releases remain readable.

    data/<id>/<partition>/      data files as originally written
    manifests/<id>/             a release's folder list and schema
    log/<entry>_<release>_<id>  an empty marker file per release activation; the last one is current
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trendlake.functions.keys import relative_file_key
from trendlake.session import broadcast_if_small, session_setting
from trendlake.sources import catalog
from trendlake.sources.formats import PARQUET
from trendlake.sources.lake import Lake
from trendlake.sources.storage import Storage
from trendlake.sources.table import check_write_mode

# Column holding the folder of a row or partition, relative to `data`.
FOLDER = "folder"

# Last partition column of an appendable table: 0 for a partition's initial write, incremented per append.
LAYER_COLUMN = "layer"

# Table property holding the number of log entries applied to the catalog.
_APPLIED_ENTRIES_PROPERTY = "trendlake.appliedEntries"


@contextmanager
def many_small_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to write small partitions on all cores and list many of them per task.

    By default, Spark coalesces them by size into a few write tasks, then starts one listing task for each.
    """
    n_tasks = str(2 * spark.sparkContext.defaultParallelism)
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
        ),
        session_setting(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_tasks
        ),
    ):
        yield


def _parent_partition(partition: str) -> str:
    return partition.rpartition("/")[0]


class _ReleaseEntry(NamedTuple):
    release: int
    manifest: str


class ReleasedTable:
    """A versioned lake table that changes only through complete releases. Supports one writer at a time."""

    def __init__(self, lake: Lake, name: str, partition_by: Sequence[str]) -> None:
        self.name = lake.name(name)
        self.partition_by = tuple(partition_by)
        self._spark = lake.spark
        self._path = f"{lake.root}/{name}"
        self._storage = Storage(lake.spark, self._path)

    def releases(self) -> list[int]:
        """Return the release numbers in activation order; the last is the current release."""
        return [entry.release for entry in self._log()]

    def write(
        self,
        df: DataFrame,
        mode: str = "append",
        *,
        release: int | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Publish rows using a `Table.write` mode and return the table. Existing rows are not read or moved.

        The last partition column must be `layer`. An append adds a layer to each affected partition, while
        the other modes replace a partition starting from layer 0. Concurrent readers see each partition as
        of some release. A write with an explicit `release` is idempotent, so it can be retried after a
        failure. Columns may be added, but existing columns cannot change type.
        """
        check_write_mode(mode)
        if self.partition_by[-1:] != (LAYER_COLUMN,):
            raise ValueError(f"{self.name} is not partitioned by {LAYER_COLUMN}")
        existing_releases = self.releases()
        if release in existing_releases:
            return self.read()
        current_manifest = (
            self.manifest(existing_releases[-1])
            if existing_releases and mode != "overwrite"
            else None
        )
        # A struct makes the join key null-safe; the literal handles tables partitioned only by layer.
        partition = F.struct(F.lit(0), *self.partition_by[:-1]).alias("_partition")
        df = self._restored(df.withColumn(LAYER_COLUMN, F.lit(0)))
        if current_manifest is not None and mode == "append":
            max_layers_df = broadcast_if_small(
                current_manifest.groupBy(partition).agg(
                    F.max(LAYER_COLUMN).alias("_top")
                )
            )
            joined_df = df.select("*", partition).join(
                max_layers_df, "_partition", "left"
            )
            df = joined_df.withColumn(
                LAYER_COLUMN, F.coalesce(F.col("_top") + 1, LAYER_COLUMN)
            ).drop("_partition", "_top")
        grouped_by_folder = self.stage(df, rebalance).groupBy(
            *self.partition_by, FOLDER
        )
        manifest = grouped_by_folder.agg(F.count("*").alias("n_rows"))
        if current_manifest is not None:
            if mode == "overwrite_partitions":
                current_manifest = current_manifest.select("*", partition).join(
                    manifest.select(partition), "_partition", "anti"
                )
            manifest = manifest.union(current_manifest.select(*manifest.columns))
        self.publish(
            max(existing_releases, default=0) + 1 if release is None else release,
            manifest,
            df.schema,
        )
        return self.read()

    def stage(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Write rows to an unpublished location and read them back with a `folder` column."""
        path = f"{self._path}/data/{uuid4().hex}"
        with many_small_partitions(self._spark) if rebalance else nullcontext():
            output_df = df.hint("rebalance", *self.partition_by) if rebalance else df
            output_df.write.partitionBy(*self.partition_by).parquet(path)
            staged_df = self._spark.read.schema(df.schema).parquet(path)
        folder = F.regexp_replace(
            relative_file_key(f"{self._path}/data"), r"/[^/]*\z", ""
        )
        return self._restored(staged_df.withColumn(FOLDER, folder))

    def manifest(self, release: int) -> DataFrame:
        """Return one row per partition of a release, with its `folder` and any other recorded metadata."""
        return self._manifest(self._entry(release))

    def publish(self, release: int, manifest: DataFrame, schema: StructType) -> None:
        """Publish a release containing exactly the partitions whose `folder`s the manifest lists.

        The release is committed once it is logged. If the job fails after that, `catch_up` completes the
        catalog update.
        """
        if release in self.releases():
            raise ValueError(f"{self.name} already has a release {release}")
        entry = _ReleaseEntry(release, uuid4().hex)
        manifest.write.parquet(f"{self._path}/manifests/{entry.manifest}")
        self._storage.write_text(
            f"manifests/{entry.manifest}/_schema.json", schema.json()
        )
        self._go_live(entry)

    def restore(self, release: int) -> None:
        """Roll back to an earlier release. Later releases are retained and can also be restored."""
        self._go_live(self._entry(release))

    def catch_up(self) -> None:
        """Sync the catalog with the log, after a failure or if the table is missing from the catalog."""
        log = self._log()
        if not log:
            return
        if not self._spark.catalog.tableExists(self.name):
            self._point(self.name, log[-1], [])
        elif (
            n_applied := int(
                catalog.get_table_property(
                    self._spark, self.name, _APPLIED_ENTRIES_PROPERTY
                )
                or 0
            )
        ) < len(log):
            self._point(self.name, log[-1], log[max(n_applied - 1, 0) : -1])
        else:
            return
        catalog.set_table_property(
            self._spark, self.name, _APPLIED_ENTRIES_PROPERTY, str(len(log))
        )

    def read(self, release: int | None = None) -> DataFrame:
        """Read the current release by table name, or another release, registered as `<name>_release_<n>`."""
        self.catch_up()
        name = self.name
        if release is not None and [release] != self.releases()[-1:]:
            name = f"{self.name}_release_{release:d}"
            self._point(name, self._entry(release), [])
        return self._restored(self._spark.table(name))

    def _log(self) -> list[_ReleaseEntry]:
        name_parts = (name.split("_") for name in self._storage.entries("log"))
        return [
            _ReleaseEntry(int(release), manifest_id)
            for _, release, manifest_id in name_parts
        ]

    def _entry(self, release: int) -> _ReleaseEntry:
        entry = next((entry for entry in self._log() if entry.release == release), None)
        if entry is None:
            raise ValueError(f"{self.name} has no release {release}")
        return entry

    def _manifest(self, entry: _ReleaseEntry) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/manifests/{entry.manifest}")

    def _schema(self, entry: _ReleaseEntry) -> StructType:
        schema_json = self._storage.read_text(
            f"manifests/{entry.manifest}/_schema.json"
        )
        return StructType.fromJson(json.loads(schema_json))

    def _locations(self, entry: _ReleaseEntry) -> dict[str, str]:
        """Map each partition to its path. This collects no more data than the catalog holds for the table."""
        folders = [
            folder for (folder,) in self._manifest(entry).select(FOLDER).collect()
        ]
        locations = {
            folder.partition("/")[2]: f"{self._path}/data/{folder}"
            for folder in folders
        }
        if len(locations) < len(folders):
            raise ValueError(
                f"Release {entry.release} of {self.name} lists a partition twice"
            )
        return locations

    def _go_live(self, entry: _ReleaseEntry) -> None:
        self.catch_up()
        log = self._log()
        # Validate before committing to the log, so a release the catalog cannot apply is rejected early.
        self._locations(entry)
        if log:
            catalog.check_same_types(
                self.name, self._schema(log[-1]), self._schema(entry)
            )
        self._storage.write_bytes(
            f"log/{len(log) + 1:08d}_{entry.release:d}_{entry.manifest}", b""
        )
        self.catch_up()

    def _point(
        self, name: str, entry: _ReleaseEntry, prior_entries: Sequence[_ReleaseEntry]
    ) -> None:
        """Point a catalog table at a release. It may currently hold partitions from any of `prior_entries`."""
        spark = self._spark
        target_paths = self._locations(entry)
        prior_paths = list(map(self._locations, prior_entries))
        if spark.catalog.tableExists(name):
            catalog.add_new_columns(spark, name, self._schema(entry))
        else:
            catalog.create_table(
                spark, name, self._path, self._schema(entry), self.partition_by, PARQUET
            )
        to_add = [
            key
            for key in target_paths
            if len(prior_paths) != 1 or key not in prior_paths[0]
        ]
        to_relocate = {
            key
            for key, path in target_paths.items()
            if any(old.get(key, path) != path for old in prior_paths)
        }
        # Drop old upper layers before relocating layer 0 and add new ones after, so releases never mix.
        changed_parents = set(map(_parent_partition, to_relocate))
        deferred = {
            key: target_paths[key]
            for key in to_add
            if _parent_partition(key) in changed_parents and key not in to_relocate
        }
        catalog.add_partitions_at(
            spark,
            name,
            {key: target_paths[key] for key in to_add if key not in deferred},
        )
        catalog.change_partitions(
            spark, name, (), set().union(*prior_paths) - set(target_paths)
        )
        for key in sorted(to_relocate):
            catalog.point_partition_at(spark, name, key, target_paths[key])
        catalog.add_partitions_at(spark, name, deferred)

    def _restored(self, df: DataFrame) -> DataFrame:
        # Spark writes '' to the default (null) partition and reads it back as null.
        string_columns = [
            name
            for name in self.partition_by
            if df.schema[name].dataType == StringType()
        ]
        return df.fillna("", string_columns)
