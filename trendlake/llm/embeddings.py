"""Near-duplicate vector detection with random-hyperplane locality-sensitive hashing (LSH).

Each hash table maps a vector to the signs of its projections on a few random hyperplanes (Charikar,
2002). Vectors with the same label that share a bucket in any table are compared by exact cosine similarity.
A pair is counted only in the first table where it collides, so links are counted once without being
materialized, and their spanning forest is merged into connected components.

Shuffling a vector costs far more than hashing it, so vectors are shuffled in large blocks and each task
builds the hash tables for its own pair of blocks (a tile). A label that fits in one block is shuffled once.
Coarse tables pre-partition the vectors only when that replicates them less than pairing all blocks would.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.batches import map_batches
from trendlake.llm.tiles import (
    UnionFind,
    assign_tiles,
    gather_tiles,
    assign_component_ids,
    iter_tile_batches,
)
from trendlake.operators.joins import join_lookup
from trendlake.session import broadcast_if_small, materialize

# Comparing a vector with this many others costs about as much as bucketing it in one more hash table.
BUCKET_SIZE = 256
MAX_BITS = 31

# Memory budget per block in a task: its vectors as doubles, plus a per-row overhead for hash codes.
BLOCK_BYTES = 96 << 20
_ROW_OVERHEAD_BYTES = 256

# Near-duplicates collide in most tables, so limit each block to about this many rows from a hot bucket.
_CROWD_SIZE = 4_096

_CHUNK_ROWS = 1_024


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    ]


class LshTables(NamedTuple):
    """A set of `count` LSH tables with `bits` hyperplanes each."""

    bits: int
    count: int

    def codes(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each vector's hash code (bucket) in every table."""
        planes = _random_hyperplanes(vectors.shape[1], self.count * self.bits, seed)
        signs = (
            (chunk @ planes > 0).reshape(len(chunk), self.count, self.bits)
            for chunk in _split_into_chunks(vectors)
        )
        return np.concatenate(
            [
                sign_bits @ (1 << np.arange(self.bits, dtype=np.int32))
                for sign_bits in signs
            ]
        )


# Coarse table used when no pre-partitioning is needed: all vectors hash to the same bucket.
_SINGLE_BUCKET = LshTables(0, 1)


def plan_lsh_tables(
    n_vectors: int, min_cosine: float, max_miss: float, bucket_size: int = BUCKET_SIZE
) -> LshTables:
    """Choose the bits per table to target `bucket_size`, and enough tables for a miss rate within `max_miss`."""
    bits = min(max(math.ceil(math.log2(max(n_vectors, 1) / bucket_size)), 4), MAX_BITS)
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
    return LshTables(bits, math.ceil(math.log(max_miss) / math.log1p(-collision_prob)))


@lru_cache(16)
def _random_hyperplanes(dimension: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, count))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of doubles with L2-normalized rows."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Divide by the largest absolute component first so that the squares cannot overflow.
    values /= np.maximum(values.max(axis=1), -values.min(axis=1))[:, None]
    values /= np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
    return values


def _with_lsh_codes(
    nodes: DataFrame, coarse_tables: LshTables, probe_table: LshTables, seed: int
) -> DataFrame:
    """Add each vector's coarse-table `codes`, and a fine-table `probe` code used to detect hot buckets."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for same_dim_batch in (
                batch.filter(pc.equal(lengths, length)) for length in lengths.unique()
            ):
                vectors = _normalize_vectors(same_dim_batch["vector"])
                offsets = (
                    np.arange(same_dim_batch.num_rows + 1, dtype=np.int32)
                    * coarse_tables.count
                )
                codes = pa.ListArray.from_arrays(
                    offsets, coarse_tables.codes(vectors, seed).ravel()
                )
                probes = pa.array(probe_table.codes(vectors, seed).ravel())
                yield same_dim_batch.append_column("codes", codes).append_column(
                    "probe", probes
                )

    return map_batches(
        nodes, encode, f"{nodes.schema.toDDL()}, codes array<int>, probe int"
    )


def _find_bucket_links(
    vectors: np.ndarray, codes: np.ndarray, n_left: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair of similar rows in a bucket once. In a two-sided tile, pairs take one row from each side."""
    order = np.argsort(codes, kind="stable")
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(codes[order])) + 1).tolist(), len(codes)]
    ):
        rows = order[start:end]
        sides = (
            (rows, rows)
            if n_left == len(codes)
            else np.split(rows, [np.searchsorted(rows, n_left)])
        )
        for left, right in product(*map(_split_into_chunks, sides)):
            if left[0] < right[-1]:
                a, b = np.nonzero(
                    (vectors[left] @ vectors[right].T >= min_cosine)
                    & (left[:, None] < right)
                )
                yield left[a], right[b]


def _search_tiles(
    tiled_df: DataFrame,
    coarse_tables: LshTables,
    min_cosine: float,
    max_miss: float,
    seed: int,
) -> DataFrame:
    """Return each linked node's spanning-forest `parent` and link count `n_links`, per tile."""

    def search_tile(tile: pa.RecordBatch, n_left: int) -> pa.RecordBatch:
        vectors = _normalize_vectors(tile["vector"])
        n_prior_tables = tile["table"][0].as_py()
        fine_tables = plan_lsh_tables(n_left, min_cosine, max_miss)
        tables = [
            *coarse_tables.codes(vectors, seed).T[:n_prior_tables],
            *fine_tables.codes(vectors, seed + 1).T.copy(),
        ]
        nodes = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        forest = UnionFind(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for table_idx in range(n_prior_tables, len(tables)):
            for a, b in _find_bucket_links(
                vectors, tables[table_idx], n_left, min_cosine
            ):
                for codes in tables[:table_idx]:
                    if not len(a):
                        break
                    is_new_pair = codes[a] != codes[b]
                    a, b = a[is_new_pair], b[is_new_pair]
                if len(a):
                    forest.link(a, b)
                    np.add.at(n_links, a, n_copies[b])
                    np.add.at(n_links, b, n_copies[a])
        result = pa.record_batch(
            {"node": nodes, "parent": nodes[forest.roots()], "n_links": n_links}
        )
        return result.filter(n_links > 0)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sides in iter_tile_batches(batches):
            for left, right in sides:
                yield search_tile(
                    batch[left.start : right.stop], left.stop - left.start
                )

    tiles = gather_tiles(tiled_df, "table", "n_copies", "vector")
    return map_batches(tiles, search_partition, "node long, parent long, n_links long")


def _find_similarity_links(
    nodes: DataFrame, min_cosine: float, max_miss: float, seed: int, block_bytes: int
) -> DataFrame:
    """Tile and search the materialized, deduplicated vectors. Each LSH level gets half of the `max_miss` budget."""
    row_bytes = F.least(8 * F.size("vector") + _ROW_OVERHEAD_BYTES, F.lit(block_bytes))
    scope_sizes = nodes.groupBy("scope").agg(
        F.count("*").alias("size"), F.sum(row_bytes).alias("weight")
    )
    max_rows, max_bytes = (
        value or 0 for value in scope_sizes.agg(F.max("size"), F.max("weight")).first()
    )
    coarse_tables = plan_lsh_tables(max_bytes, min_cosine, max_miss / 2, block_bytes)
    coarse_tables = (
        coarse_tables
        if coarse_tables.count * block_bytes < max_bytes
        else _SINGLE_BUCKET
    )
    hashed = _with_lsh_codes(
        nodes,
        coarse_tables,
        plan_lsh_tables(max_rows, min_cosine, max_miss)._replace(count=1),
        seed,
    )
    hot_buckets = materialize(
        hashed.groupBy("scope", "probe").count().filter(F.col("count") > _CROWD_SIZE)
    )
    hot_row_weight = F.when(F.col("count").isNotNull(), block_bytes // _CROWD_SIZE)
    bucketed = (
        hashed.join(broadcast_if_small(hot_buckets), ["scope", "probe"], "left")
        .select("*", F.posexplode("codes").alias("table", "code"))
        .withColumns(
            {
                "group": F.xxhash64("scope", "table", "code"),
                "weight": F.greatest(row_bytes, hot_row_weight),
            }
        )
    )
    return _search_tiles(
        assign_tiles(bucketed, block_bytes),
        coarse_tables,
        min_cosine,
        max_miss / 2,
        seed,
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float,
    *,
    max_miss: float = 1e-6,
    seed: int = 1,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Vectors with the same label and dimension are linked if their cosine similarity, in double precision,
    is at least `min_cosine`. There are no false positives, and a pair at the threshold is missed with
    probability at most `max_miss`, regardless of input size. `component_id` is the minimum id in the
    connected component.

    A row has no links if its label is null or its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows count as separate vectors and link to each other. Null ids
    sort last. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < max_miss < 1):
        raise ValueError("min_cosine and max_miss must lie between 0 and 1")
    vector = column(vector_column)
    label = column(label_column) if label_column else F.lit(0)
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        column(id_column).alias("vec_id"),
        F.when(label.isNotNull() & _is_valid_vector(vector), content_hash).alias(
            "content"
        ),
        F.xxhash64(label, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    nodes = materialize(
        rows.filter(F.col("content").isNotNull())
        .groupBy("content", "scope")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("n_copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    search_input = nodes.select("node", "scope", "n_copies", "vector")
    links = materialize(
        _find_similarity_links(search_input, min_cosine, max_miss, seed, block_bytes)
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    components = assign_component_ids(nodes.drop("vector", "scope"), links).join(
        link_counts, "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        rows.select("vec_id", "content"), components, ["content"], "left"
    ).select(
        "vec_id",
        (
            F.coalesce("to_others", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
