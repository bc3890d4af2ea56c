"""Shuffle integer columns as compressed blocks.

A corpus has hundreds of n-grams per document. Shuffling each as a Spark row would cost several times as
much as the text it represents, in both bytes and time, so each task sends one block per shard instead.

With very many shards, blocks would shrink back to single rows, so `ShardRouter` uses a two-stage shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.arrays import lengths_to_offsets
from trendlake.llm.batches import map_batches

BLOCK_SCHEMA = "shard int, kind int, block binary"

# Up to this many shards, blocks are large enough for a single-stage shuffle.
MAX_DIRECT_SHARDS = 2_048

_MAX_TASKS = 50_000
_CODEC = pa.Codec("zstd", 1)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Split equal-length columns of 8-byte values into byte planes and compress them into one block."""
    planes = np.empty((len(columns), 8, len(columns[0])), np.uint8)
    for column_planes, values in zip(planes, columns):
        for plane, plane_bytes in zip(
            column_planes, np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
        ):
            plane[:] = plane_bytes
    shape = np.array([len(columns), len(columns[0])], "<i8")
    return shape.tobytes() + _CODEC.compress(planes.ravel(), asbytes=True)


def unpack_block(block: bytes) -> np.ndarray:
    """Decompress a block to an int64 array of shape (n_columns, n_rows). View double columns as float64."""
    n_columns, n_rows = np.frombuffer(block, "<i8", 2).tolist()
    planes = np.frombuffer(
        _CODEC.decompress(memoryview(block)[16:], 8 * n_columns * n_rows), np.uint8
    )
    values = np.empty((n_columns, n_rows, 8), np.uint8)
    for byte_index, plane in enumerate(
        planes.reshape(n_columns, 8, n_rows).swapaxes(0, 1)
    ):
        values[..., byte_index] = plane
    return values.view(np.int64).reshape(n_columns, n_rows)


def build_block_batch(
    shards: Sequence[int], kind: int, blocks: Sequence[bytes]
) -> pa.RecordBatch:
    """Build a record batch that matches `BLOCK_SCHEMA`."""
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "kind": pa.array([kind] * len(blocks), pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def scatter_to_shards(
    shards: np.ndarray, columns: Sequence[np.ndarray], kind: int = 0
) -> pa.RecordBatch:
    """Pack rows into one block per non-empty shard, preserving row order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_ids, counts = np.unique(shards, return_counts=True)
    row_groups = (
        order[start:end] for start, end in pairwise(lengths_to_offsets(counts))
    )
    return build_block_batch(
        shard_ids,
        kind,
        [pack([values[rows] for values in columns]) for rows in row_groups],
    )


def repartition_by_shard(blocks_df: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin and sort each partition by shard and kind."""
    partitioned_df = blocks_df.repartitionById(
        min(n_shards, _MAX_TASKS), F.col("shard")
    )
    return partitioned_df.sortWithinPartitions("shard", "kind")


def _coalesce_blocks(blocks: Iterable[bytes], n_rows: int) -> Iterator[np.ndarray]:
    """Unpack blocks and concatenate small ones until they reach `n_rows` rows."""
    pending, n_pending = [], 0
    for block in blocks:
        pending.append(unpack_block(block))
        n_pending += pending[-1].shape[1]
        if n_pending >= n_rows:
            yield np.hstack(pending) if len(pending) > 1 else pending[0]
            pending, n_pending = [], 0
    if pending:
        yield np.hstack(pending)


def iter_shard_blocks(
    batches: Iterable[pa.RecordBatch], n_rows: int = 1 << 18
) -> Iterator[tuple[int, Iterator[tuple[int, np.ndarray]]]]:
    """Yield each shard in a partition with an iterator of (kind, columns) chunks of about `n_rows` rows."""

    def unpack_by_kind(rows: Iterable[dict]) -> Iterator[tuple[int, np.ndarray]]:
        for kind, kind_rows in groupby(rows, itemgetter("kind")):
            yield from (
                (kind, columns)
                for columns in _coalesce_blocks(
                    map(itemgetter("block"), kind_rows), n_rows
                )
            )

    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (shard, unpack_by_kind(shard_rows))
        for shard, shard_rows in groupby(rows, itemgetter("shard"))
    )


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to their shards directly, or through relays if `n_shards` exceeds `direct_shards`.

    With relays, the shards form a square grid with one relay per cell. A sender builds one block per grid
    row and sends it to the relay in its own grid column. The relay merges blocks from many senders and
    redistributes the records along its grid row. Senders and relays each write to only about sqrt(n_shards)
    targets, and a relay receives about as many records as a shard. Both modes deliver the same records.
    """

    n_shards: int
    direct_shards: int = MAX_DIRECT_SHARDS

    def send(
        self, shards: np.ndarray, columns: Sequence[np.ndarray], kind: int = 0
    ) -> pa.RecordBatch:
        """Pack rows into blocks. Must run inside a Spark task. Blocks sent to a relay are tagged with `~kind`."""
        if self.n_shards <= self.direct_shards:
            return scatter_to_shards(shards, columns, kind)
        grid_width = math.isqrt(self.n_shards - 1) + 1
        relays = (
            shards // grid_width * grid_width
            + TaskContext.get().partitionId() % grid_width
        )
        return scatter_to_shards(relays, [shards.astype(np.int64), *columns], ~kind)

    def deliver(
        self, sent_df: DataFrame, stored_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition the output of `send` by shard, along with stored blocks that already have final shard ids."""
        if self.n_shards > self.direct_shards:
            sent_df = map_batches(
                repartition_by_shard(sent_df, self.n_shards),
                _relay_blocks,
                BLOCK_SCHEMA,
            )
        return repartition_by_shard(
            sent_df if stored_df is None else stored_df.unionByName(sent_df),
            self.n_shards,
        )


def _relay_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, blocks in iter_shard_blocks(batches):
        for kind, columns in blocks:
            if kind < 0:
                yield scatter_to_shards(columns[0], columns[1:], ~kind)
            else:
                yield build_block_batch([shard], kind, [pack(columns)])
