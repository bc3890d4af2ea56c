"""Write files whose names come from the data, which Spark's built-in writers do not support.

A large file is written by many tasks in parallel:

1. Each task writes the header and its share of the file's text to a hidden temporary piece.
2. A prefix sum of the piece sizes gives their offsets, and tasks copy them into the first piece in parallel.
3. The first piece, which now holds the whole file, is renamed to the target path.

HDFS and object stores do not support random writes, so there a single task concatenates each file's pieces.
"""

import math
import shutil
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendlake.session import Steps, materialize, session_setting, ship_library
from trendlake.sources.executor_files import resolve_file_system, replacing
from trendlake.sources.storage import UniqueFolder, Storage

# Approximate number of bytes that one task sorts or copies.
TASK_BYTES = 128 << 20

# Approximate size of each Arrow batch sent to Python. Spark's default batches are up to 16 times as large.
_BATCH_BYTES = 4 << 20

_PIECE_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "task": pa.int32(),
        "piece": pa.string(),
        "n_bytes": pa.int64(),
    }
)


def _below(root: str, key: str) -> str:
    if ".." in key.split("/"):
        raise ValueError(f"The key {key!r} could lead out of its folder")
    return f"{root}/{key}"


def _allows_random_writes(uri: str) -> bool:
    return uri.startswith("file:")


def _n_tasks(spark: SparkSession, n_bytes: int, task_bytes: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_bytes / task_bytes))


def _repartition_for_write(
    parts_df: DataFrame, steps: Steps, task_bytes: int
) -> DataFrame:
    """Sort each partition by file. If there is a `place` column, range-partition and sort by it as well."""
    if "place" not in parts_df.columns:
        return parts_df.sortWithinPartitions("object_key")
    stored_df = steps.store(parts_df.select("object_key", "place", "text"))
    n_bytes = stored_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Break ties by storage position, so that rows with the same `place` can span several partitions.
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    partitioned_df = stored_df.withColumn("origin", tiebreaker).repartitionByRange(
        _n_tasks(parts_df.sparkSession, n_bytes, task_bytes),
        "object_key",
        "place",
        "origin",
    )
    return partitioned_df.sortWithinPartitions("object_key", "place")


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """For each run of equal keys in a batch, yield the key and the UTF-8 buffer slice holding its text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        start = 0
        if texts.null_count:
            raise ValueError("A null text cannot be written to a file")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = pa.Array.from_buffers(
            pa.int64(), len(texts) + 1, [None, offsets_buffer], offset=texts.offset
        )
        for key, group in groupby(batch["object_key"].to_pylist()):
            end = start + len(list(group))
            yield key, data_buffer[offsets[start].as_py() : offsets[end].as_py()]
            start = end


def _write_pieces(
    pending: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one piece per file to a folder unique to this task attempt. `n_bytes` excludes the header."""
    filesystem, root = resolve_file_system(pending)
    task_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex
    filesystem.create_dir(f"{root}/{attempt_id}")

    def write_each_piece() -> Iterator[dict]:
        for index, (key, chunks) in enumerate(
            groupby(_iter_encoded_chunks(batches), lambda row: row[0])
        ):
            piece = f"{attempt_id}/{index}"
            with filesystem.open_output_stream(
                f"{root}/{piece}", None, 1 << 16
            ) as file:
                file.write(header)
                n_bytes = sum(file.write(content) for _, content in chunks)
            yield {
                "object_key": key,
                "task": task_id,
                "piece": piece,
                "n_bytes": n_bytes,
            }

    pieces = write_each_piece()
    while batch_rows := list(islice(pieces, 1_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, _PIECE_SCHEMA)


def _copy_from_offset(
    filesystem: fs.FileSystem, path: str, start: int, target: BinaryIO
) -> None:
    with filesystem.open_input_file(path) as source:
        source.seek(start)
        shutil.copyfileobj(source, target, 1 << 20)


def _concatenate_pieces(
    pieces_df: DataFrame, pending: str, header: bytes, task_bytes: int
) -> None:
    """Copy each file's remaining pieces into its first piece at their offsets. This is idempotent."""

    def copy_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(pending)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open(f"{root}/{row['first']}", "r+b") as file:
                file.seek(len(header) + row["offset"])
                _copy_from_offset(
                    filesystem, f"{root}/{row['piece']}", len(header), file
                )
        yield from ()

    running_window = Window.partitionBy("object_key").orderBy("task")
    offset = F.sum("n_bytes").over(running_window) - F.col("n_bytes")
    offsets_df = pieces_df.withColumns(
        {"first": F.first("piece").over(running_window), "offset": offset}
    )
    remaining_df = offsets_df.where(F.col("piece") != F.col("first"))
    if n_bytes := remaining_df.agg(F.sum("n_bytes")).first()[0]:
        partitioned_df = remaining_df.repartition(
            _n_tasks(pieces_df.sparkSession, n_bytes, task_bytes)
        )
        partitioned_df.mapInArrow(copy_pieces, "done boolean").write.format(
            "noop"
        ).mode("append").save()


def _commit_files(
    folder: str, pending: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each file to its final path, first concatenating its `pieces` if it still has several."""
    (filesystem, root), (_, pending_root) = resolve_file_system(
        folder
    ), resolve_file_system(pending)
    for batch in batches:
        for row in batch.to_pylist():
            paths = [f"{pending_root}/{piece}" for piece in row["pieces"]]
            target = _below(root, row["object_key"])
            if len(paths) > 1:
                with replacing(filesystem, target, pending_root) as file:
                    file.write(header)
                    for path in paths:
                        _copy_from_offset(filesystem, path, len(header), file)
            # An earlier task attempt may have already renamed the piece.
            elif (
                filesystem.get_file_info(paths[0]).is_file
                or not filesystem.get_file_info(target).is_file
            ):
                filesystem.create_dir(target.rpartition("/")[0])
                filesystem.move(paths[0], target)
        yield batch.select(["object_key", "n_bytes"])


def write_named_files(
    parts_df: DataFrame, folder: str, header: str = "", task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Write one UTF-8 file per `object_key` under a folder: the `header` followed by its `text` values.

    Values are ordered by `place`. Without that column their order is undefined and no text is shuffled.
    Files are streamed and committed atomically, and a retry replaces the whole file. Returns each
    `object_key` with its `n_bytes`.
    """
    spark = parts_df.sparkSession
    header_bytes = header.encode()
    ship_library(spark)
    storage = Storage(spark, folder)
    storage.make_folder()
    temp_folder = UniqueFolder(spark, f"{folder}/.pending")
    root = storage.qualified_root()
    pending = temp_folder.qualified_root()
    try:
        with Steps() as steps:
            texts_df = _repartition_for_write(parts_df, steps, task_bytes).select(
                "object_key", "text"
            )
            write_fn = partial(_write_pieces, pending, header_bytes)
            with session_setting(
                spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
            ):
                pieces_df = steps.advance(
                    texts_df.mapInArrow(write_fn, from_arrow_schema(_PIECE_SCHEMA))
                )
            if _allows_random_writes(root):
                _concatenate_pieces(pieces_df, pending, header_bytes, task_bytes)
                pieces_to_commit = F.array(F.min_by("piece", "task"))
            else:
                pieces_to_commit = F.sort_array(
                    F.collect_list(F.struct("task", "piece"))
                )["piece"]
            partitioned_df = pieces_df.repartition(
                spark.sparkContext.defaultParallelism, "object_key"
            )
            files_df = partitioned_df.groupBy("object_key").agg(
                pieces_to_commit.alias("pieces"),
                (F.sum("n_bytes") + len(header_bytes)).alias("n_bytes"),
            )
            commit_fn = partial(_commit_files, root, pending, header_bytes)
            return materialize(
                files_df.mapInArrow(commit_fn, "object_key string, n_bytes bigint")
            )
    finally:
        temp_folder.remove()


def move_named_files(keys_df: DataFrame, folder: str, target_folder: str) -> None:
    """Move the files with the given distinct `object_key`s to another folder, skipping missing files."""

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), (_, target_root) = resolve_file_system(
            folder
        ), resolve_file_system(target_folder)
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            source = _below(root, key)
            target = _below(target_root, key)
            if filesystem.get_file_info(source).is_file:
                filesystem.create_dir(target.rpartition("/")[0])
                filesystem.move(source, target)
        yield from ()

    ship_library(keys_df.sparkSession)
    keys_df.select("object_key").mapInArrow(move_files, "done boolean").write.format(
        "noop"
    ).mode("append").save()
