"""Tiled all-pairs comparison within groups, without materializing the pairs as rows.

Each group is split into blocks of bounded size. Each pair of blocks forms a tile, for which one
task computes a similarity matrix. This distributes a group of any size across the cluster, and
each tile emits only a spanning forest of its links.

Members are rows with a `group`, a `node` (both long), a `weight` in bytes and any payload columns.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.batches import map_batches
from trendlake.operators.components import connected_components
from trendlake.operators.joins import join_lookup
from trendlake.session import broadcast_if_small, materialize

BLOCK_BYTES = 2 << 20

# Minimum member weight, which caps a block at about 1,000 members.
MIN_WEIGHT = 2 << 10

_TILE_KEYS = ("group", "low", "high")
_PIVOT_BLOCK = -1
_MAX_PENDING_LINKS = 1 << 20

# Returns the boolean similarity matrix of two payload lists, which may be the same list.
SimilarityFn = Callable[[list[bytes], list[bytes]], np.ndarray]


def _block_count(block_bytes: int, condition: Column | None = None) -> Column:
    """Count the blocks needed for members matching `condition`. An oversized member counts as one block."""
    weight = F.least("weight", F.lit(block_bytes))
    total = F.sum(weight if condition is None else F.when(condition, weight))
    return F.ceil(F.coalesce(total, F.lit(0)) / block_bytes)


def _block_index(count: str) -> Column:
    return F.pmod(F.xxhash64("node", "group"), F.col(count))


def assign_tiles(
    members: DataFrame, block_bytes: int, settled: Column | None = None
) -> DataFrame:
    """Replicate each member to its tiles, skipping tiles that would only compare `settled` members."""
    members = members.withColumn(
        "settled", F.lit(False) if settled is None else settled
    )
    block_counts = members.groupBy("group").agg(
        _block_count(block_bytes, ~F.col("settled")).alias("n_open"),
        _block_count(block_bytes, F.col("settled")).alias("n_settled"),
    )
    # Most groups are a single unsettled block. Joining only the rest usually avoids shuffling the payloads.
    non_default_counts = materialize(
        block_counts.filter((F.col("n_open") != 1) | (F.col("n_settled") > 0))
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    is_settled = F.col("settled")
    block = F.when(is_settled, n_open + _block_index("n_settled")).otherwise(
        _block_index("n_open")
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(broadcast_if_small(non_default_counts), "group", "left")
        .fillna({"n_open": 1, "n_settled": 0})
        .filter(n_open > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def gather_tiles(dealt: DataFrame, *payload: str) -> DataFrame:
    """Repartition rows by tile and sort them in the order that `iter_tile_batches` expects."""
    rows = dealt.select(*_TILE_KEYS, "block", "node", *payload)
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")


def _tile_bounds(batch: pa.RecordBatch) -> list[int]:
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in _TILE_KEYS], axis=0
    )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), batch.num_rows]


def _tile_slices(batch: pa.RecordBatch) -> list[tuple[slice, slice]]:
    low, high, block = (batch[name].to_numpy() for name in ("low", "high", "block"))
    tile_slices = []
    for start, end in pairwise(_tile_bounds(batch)):
        if low[start] == high[start]:
            if end - start > 1:
                tile_slices.append((slice(start, end), slice(start, end)))
        elif block[start] != block[end - 1]:
            middle = start + int(np.searchsorted(block[start:end], high[start]))
            tile_slices.append((slice(start, middle), slice(middle, end)))
    return tile_slices


def iter_tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple[slice, slice]]]]:
    """Yield batches of complete tiles with each tile's left and right slices (equal for diagonal tiles)."""
    carryover = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*carryover, batch])
            last_start = _tile_bounds(batch)[-2]
            carryover = [batch[last_start:]]
            if last_start:
                yield batch[:last_start], _tile_slices(batch[:last_start])
    yield from ((batch, _tile_slices(batch)) for batch in carryover)


def linked_row_pairs(
    matrix: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile's similarity matrix to unique pairs of batch row indices."""
    a, b = np.nonzero(matrix)
    a, b = a + left.start, b + right.start
    return a[a < b], b[a < b]


class UnionFind:
    """Union-find over the rows of a batch, storing one root per row regardless of the number of links."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)
        self._pending, self._n_pending = [], 0

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        self._pending.append((a, b))
        self._n_pending += len(a)
        if self._n_pending > _MAX_PENDING_LINKS:
            self.roots()

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        if self._pending:
            a, b = (np.concatenate(endpoints) for endpoints in zip(*self._pending))
            self._pending, self._n_pending = [], 0
            while (roots_differ := self._roots[a] != self._roots[b]).any():
                a = self._roots[a[roots_differ]]
                b = self._roots[b[roots_differ]]
                np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
                while ((grandparents := self._roots[self._roots]) != self._roots).any():
                    self._roots = grandparents
        return self._roots


def _compare_tiles(
    batch: pa.RecordBatch,
    tile_slices: list[tuple[slice, slice]],
    similarity_fn: SimilarityFn,
) -> Iterator[tuple[np.ndarray, slice, slice]]:
    """Yield each tile's similarity matrix with its left and right slices."""
    payloads = batch["payload"].to_pylist()
    for left, right in tile_slices:
        left_payloads = payloads[left]
        yield similarity_fn(
            left_payloads, left_payloads if left == right else payloads[right]
        ), left, right


def _tile_links(dealt: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in iter_tile_batches(batches):
            union_find = UnionFind(batch.num_rows)
            for tile in _compare_tiles(batch, tile_slices, similarity_fn):
                union_find.link(*linked_row_pairs(*tile))
            nodes = batch["node"].to_numpy()
            roots = union_find.roots()
            links = pa.record_batch(
                {"group": batch["group"], "node": nodes, "parent": nodes[roots]}
            )
            yield links.filter(roots != np.arange(len(roots)))

    return map_batches(
        gather_tiles(dealt, "payload"),
        compute_links,
        "group long, node long, parent long",
    )


def _select_pivots(blocked: DataFrame, similarity_fn: SimilarityFn) -> DataFrame:
    """Select each group's pivot: the `node` similar to the largest fraction of its own block."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in iter_tile_batches(batches):
            shares = np.zeros(batch.num_rows)
            for matrix, block, _ in _compare_tiles(batch, tile_slices, similarity_fn):
                n_similar = matrix.sum(axis=1) - matrix.diagonal()
                shares[block.start + n_similar.argmax()] = n_similar.max() / len(matrix)
            yield batch.select(["group", "node"]).append_column(
                "share", pa.array(shares)
            ).filter(shares > 0)

    diagonal_tiles = gather_tiles(blocked.withColumn("low", F.col("block")), "payload")
    candidates = map_batches(
        diagonal_tiles, find_candidates, "group long, node long, share double"
    )
    return candidates.groupBy("group").agg(
        F.max(F.struct("share", "node"))["node"].alias("node")
    )


def _links_to_pivots(
    members: DataFrame, large_groups: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Compare all members of each large group with the group's pivot, one block at a time."""
    large_members = members.join(broadcast_if_small(large_groups), "group")
    blocked = large_members.withColumns(
        dict.fromkeys(("block", "high"), _block_index("n_blocks"))
    )
    pivots = (
        large_members.join(
            broadcast_if_small(materialize(_select_pivots(blocked, similarity_fn))),
            ["group", "node"],
        )
        .withColumn("block", F.lit(_PIVOT_BLOCK))
        .withColumn("high", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    )
    return _tile_links(
        blocked.unionByName(pivots).withColumn("low", F.lit(_PIVOT_BLOCK)),
        similarity_fn,
    )


def spanning_links(
    members: DataFrame, similarity_fn: SimilarityFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return links (`node`, `parent`) with the same connected components as all similar pairs within groups.

    `members` needs a binary `payload` and should be materialized. In a large group, members similar
    to the pivot are already connected and are not compared with each other. The cost for a group of
    near-duplicates is therefore linear in its size, even if they are connected only via the original.
    """
    block_counts = members.groupBy("group").agg(
        _block_count(block_bytes).alias("n_blocks")
    )
    large_groups = materialize(block_counts.filter(F.col("n_blocks") > 1))
    if large_groups.isEmpty():
        single_tiles = members.withColumns(
            dict.fromkeys(("low", "high", "block"), F.lit(0))
        )
        return _tile_links(single_tiles, similarity_fn).drop("group")
    pivot_links = materialize(_links_to_pivots(members, large_groups, similarity_fn))
    with_parents = members.join(
        broadcast_if_small(pivot_links), ["group", "node"], "left"
    )
    remaining_links = _tile_links(
        assign_tiles(with_parents, block_bytes, F.col("parent").isNotNull()),
        similarity_fn,
    )
    return pivot_links.unionByName(remaining_links).drop("group")


def label_components(links: DataFrame) -> DataFrame:
    """Label every linked `node`, including roots, with the smallest node in its `component`."""
    non_roots = connected_components(links, "node", "parent")
    return non_roots.unionByName(
        non_roots.select(F.col("component").alias("node"), "component").distinct()
    )


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component` and `component_id` (the component's minimum `least_id`) to `nodes`.

    `links` is evaluated eagerly, so the result does not read it again.
    """
    linked_nodes = label_components(links).join(
        nodes.select("node", "least_id"), "node"
    )
    min_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labels = join_lookup(linked_nodes.drop("least_id"), min_ids, ["component"])
    return nodes.join(labels, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "least_id"),
        }
    )
