"""File access from Python on the executors, where Spark's file system APIs are unavailable."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from fnmatch import fnmatchcase
from itertools import islice
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from trendlake.session import create_literal_df, ship_library
from trendlake.sources.storage import Storage


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style local, HDFS, S3 or GCS path to an Arrow file system and the path within it."""
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def replacing(
    system: fs.FileSystem, path: str, pending_folder: str
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that readers never see a partial write."""
    temp_path = f"{pending_folder}/.pending-{uuid4().hex}"
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(temp_path, None, 1 << 16) as file:
        yield file
    system.move(temp_path, path)


def _walk(system: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """List `path` recursively. Arrow lists directories eagerly, so local ones are scanned lazily instead."""
    info = system.get_file_info(path)
    if info.is_file:
        yield info
    elif not isinstance(system, fs.LocalFileSystem):
        yield from system.get_file_info(
            fs.FileSelector(info.path, allow_not_found=True, recursive=True)
        )
    elif info.type == fs.FileType.Directory:
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            for entry in entries:
                yield from _walk(system, entry.path)


def iter_entry_files(
    system: fs.FileSystem, root: str, entry: str
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield `(key, file info)` for each file at or under `entry`, with keys relative to `root`."""
    return (
        (file.path[len(root) + 1 :], file)
        for file in _walk(system, f"{root}/{entry}")
        if file.is_file
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the `object_key`, `landed_at` and `n_bytes` of files whose names match `pattern`.

    Tasks list the non-hidden top-level entries in parallel. Unlike Spark's readers, they skip nothing under them.
    """
    storage = Storage(spark, folder)
    root_uri = storage.qualified_root()

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(root_uri)
        entry_names = (name for batch in batches for name in batch["entry"].to_pylist())
        all_files = (
            pair
            for name in entry_names
            for pair in iter_entry_files(filesystem, root, name)
        )
        matching_files = (
            (key, file)
            for key, file in all_files
            if fnmatchcase(file.base_name, pattern)
        )
        while files := dict(islice(matching_files, 1_000)):
            columns = [
                pa.array(files.keys(), pa.string()),
                pa.array(
                    (file.mtime_ns // 1_000_000 * 1_000 for file in files.values()),
                    pa.timestamp("us"),
                ),
                pa.array((file.size for file in files.values()), pa.int64()),
            ]
            yield pa.record_batch(columns, ["object_key", "landed_at", "n_bytes"])

    ship_library(spark)
    entries_df = create_literal_df(
        spark, [{"entry": entry} for entry in storage.entries()], "entry string"
    )
    partitioned_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
    return partitioned_df.mapInArrow(
        list_partition_files,
        "object_key string, landed_at timestamp_ntz, n_bytes bigint",
    )
