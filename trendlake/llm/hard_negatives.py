"""Hard negative mining: find rows with other labels that score almost as high as an anchor's positives.

Vectors are quantized to integers and packed into bit planes once. Two exact searches follow, first for the
positives within each label and then for the negatives among all rows. Each search partitions the anchors into
blocks of bounded size and the candidates into shards. A task holds one block in memory, streams one shard
against it, scores the pairs with `bit_planes`, and emits only each anchor's top-k candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    split_bytes_at_offsets,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
)
from trendlake.llm.batches import map_batches
from trendlake.llm.bit_planes import (
    GROUP_SIZE,
    SubsetSumTables,
    pack_planes,
    stack_planes,
    unpack_planes,
)
from trendlake.operators.ranking import top_n_per_group
from trendlake.session import Steps, broadcast_if_small, materialize

# Scores are ranked as longs. They saturate at this magnitude, which represents any score that would overflow.
_SCORE_LIMIT = (1 << 63) - 2

# Vectors with a larger component are packed and scored separately, so their extra bit planes don't slow the rest.
_COMPONENT_LIMIT = 1 << 24

# Scoring batch sizes, chosen so that the lookup tables and sums fit in the CPU cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1024

# Task memory used per anchor, excluding its bit planes.
_ANCHOR_OVERHEAD_BYTES = 1024

_TILE_KEYS = ("scope", "block", "shard")
_TILE_SIDE_KEYS = (*_TILE_KEYS, "is_candidate")


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining settings. `block_bytes` and `shard_rows` only limit a task's memory and run time."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    block_bytes: int = 64 << 20
    shard_rows: int = 1 << 18

    def __post_init__(self) -> None:
        sizes = (
            self.n_positives,
            self.n_negatives,
            self.scale,
            self.block_bytes,
            self.shard_rows,
        )
        if min(sizes) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"Not a possible search: {self}")


def _pack_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Replace each valid `vector` with its bit `planes`, their byte width `n_groups`, and an `is_huge` flag."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy().astype(np.int64)
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(
                    batch["vector"].flatten().to_numpy(zero_copy_only=False) * scale
                )
                max_abs = reduce_runs(np.maximum, np.abs(values), lengths)
            is_valid = np.isfinite(max_abs)
            is_huge = max_abs > _COMPONENT_LIMIT
            widths = np.maximum(-(-lengths // GROUP_SIZE), 1)
            starts = lengths_to_offsets(lengths)
            for width, huge in sorted(
                set(zip(widths[is_valid].tolist(), is_huge[is_valid].tolist()))
            ):
                indices = np.flatnonzero(
                    is_valid & (widths == width) & (is_huge == huge)
                )
                matrix = np.zeros((len(indices), width * GROUP_SIZE))
                is_filled = np.arange(width * GROUP_SIZE) < lengths[indices, None]
                matrix[is_filled] = values[
                    concat_ranges(starts[indices], lengths[indices])
                ]
                planes = pack_planes(
                    np.frompyfunc(int, 1, 1)(matrix)
                    if huge
                    else matrix.astype(np.int64)
                )
                offsets = np.arange(len(indices) + 1) * planes[0].size
                yield (
                    batch.drop_columns("vector")
                    .take(indices)
                    .append_column(
                        "n_groups", pa.array(np.full(len(indices), width, np.int32))
                    )
                    .append_column(
                        "planes", split_bytes_at_offsets(planes.ravel(), offsets)
                    )
                    .append_column("is_huge", pa.array(is_huge[indices]))
                )

    passthrough_ddl = df.drop("vector").schema.toDDL()
    return map_batches(
        df, pack, f"{passthrough_ddl}, n_groups int, planes binary, is_huge boolean"
    )


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    return stack_planes(batch["planes"], batch["n_groups"].to_numpy())


class _TopKCandidates:
    """Track the running top-k candidates in each score band for a batch of anchors.

    Candidates must arrive sorted by id, so that a full band only needs to accept scores above its lowest.
    """

    def __init__(self, anchors: pa.RecordBatch, k: int, same_label: bool) -> None:
        self._n_best, self._same_label = k, same_label
        self._planes = _planes(anchors)
        self._rows = anchors["row"].to_numpy()
        self._labels = anchors["label"].dictionary_encode()
        counts = pc.list_value_length(anchors["bands"]).to_numpy()
        bands = anchors["bands"].flatten()
        is_band = np.arange(counts.max()) < counts[:, None]
        self._floors = np.full(is_band.shape, _SCORE_LIMIT)
        self._ceilings = np.full(is_band.shape, -_SCORE_LIMIT)
        self._floors[is_band], self._ceilings[is_band] = bands.field(
            "floor"
        ), bands.field("ceiling")
        self._slots = self._scores = self._ids = np.empty(0, np.int64)

    def compare(self, candidates: pa.RecordBatch, planes: np.ndarray) -> None:
        tables = SubsetSumTables(unpack_planes(self._planes))
        if self._same_label:
            anchor_keys = self._rows
            candidate_keys = candidates["row"].to_numpy()
        else:
            anchor_keys = self._labels.indices.to_numpy()
            candidate_keys = (
                pc.index_in(candidates["label"], self._labels.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
        ids = candidates["id"].to_numpy()
        for start in range(0, len(ids), _CANDIDATES_AT_ONCE):
            chunk = slice(start, start + _CANDIDATES_AT_ONCE)
            scores = tables.scores(planes[:, :, chunk])
            if scores.dtype == object:
                scores = scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT).astype(np.int64)
            self._admit(scores, candidate_keys[chunk, None] != anchor_keys, ids[chunk])

    def _admit(
        self, scores: np.ndarray, is_eligible: np.ndarray, ids: np.ndarray
    ) -> None:
        candidate, anchor = np.nonzero(
            is_eligible & (scores >= self._floors.min(axis=1))
        )
        pair_scores = scores[candidate, anchor, None]
        matches, band = np.nonzero(
            (pair_scores >= self._floors[anchor])
            & (pair_scores <= self._ceilings[anchor])
        )
        if not len(matches):
            return
        slots = np.concatenate(
            (self._slots, anchor[matches] * self._floors.shape[1] + band)
        )
        scores = np.concatenate((self._scores, pair_scores[matches, 0]))
        ids = np.concatenate((self._ids, ids[candidate[matches]]))
        order = np.lexsort((-scores, slots))
        ranks = np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        top_k = order[ranks < self._n_best]
        kth = order[ranks == self._n_best - 1]
        self._floors.flat[slots[kth]] = scores[kth] + 1
        self._slots, self._scores, self._ids = slots[top_k], scores[top_k], ids[top_k]

    def found(self) -> pa.RecordBatch:
        anchor, band = np.divmod(self._slots, self._floors.shape[1])
        columns = {
            "row": self._rows[anchor],
            "band": band,
            "id": self._ids,
            "score": self._scores,
        }
        return pa.record_batch(columns)


def _iter_tile_sides(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """Yield `(tile, is_candidate, rows)` for each run of rows with the same tile, side and `is_huge` flag."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_TILE_SIDE_KEYS, "is_huge")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            *tile, is_candidate, _ = keys[start].tolist()
            yield tuple(tile), bool(is_candidate), batch[start:end]


def _assign_tiles(
    anchors: DataFrame,
    candidates: DataFrame,
    join_key: Column,
    config: MiningConfig,
    steps: Steps,
) -> DataFrame:
    """Assign rows to tiles so that each anchor is paired exactly once with every candidate sharing its `join_key`."""
    is_candidate = F.col("is_candidate")
    combined = (
        anchors.withColumn("is_candidate", F.lit(False))
        .unionByName(
            candidates.withColumn("is_candidate", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("within", join_key)
    )
    row_bytes = F.least(
        F.octet_length("planes") + _ANCHOR_OVERHEAD_BYTES, F.lit(config.block_bytes)
    )
    sizes = combined.groupBy("within").agg(
        F.ceil(F.sum(F.when(~is_candidate, row_bytes)) / config.block_bytes).alias(
            "n_blocks"
        ),
        F.ceil(F.count_if(is_candidate) / config.shard_rows).alias("n_shards"),
    )
    keys_with_anchors = sizes.filter(F.col("n_blocks") > 0)
    grid = steps.store(
        keys_with_anchors.withColumn("scope", F.monotonically_increasing_id())
    )

    def explode_partition_ids(count_column: str, is_hash_partitioned: Column) -> Column:
        hash_partition = F.array(F.pmod(F.xxhash64("row"), F.col(count_column)))
        return F.explode(
            F.when(is_hash_partitioned, hash_partition).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    return (
        combined.join(broadcast_if_small(grid), "within")
        .withColumn("block", explode_partition_ids("n_blocks", ~is_candidate))
        .withColumn("shard", explode_partition_ids("n_shards", is_candidate))
        .select(
            *_TILE_SIDE_KEYS,
            "row",
            "id",
            "label",
            "n_groups",
            "planes",
            "is_huge",
            "bands",
        )
    )


def _search_top_k(
    tiles: DataFrame, k: int, same_label: bool, n_tasks: int
) -> DataFrame:
    """Return the `id`, `score` and rank (`place`) of the top `k` candidates per anchor `row` and `band`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sides in groupby(_iter_tile_sides(batches), itemgetter(0)):
            accumulators = []
            for _, is_candidate, rows in sides:
                if is_candidate:
                    planes = _planes(rows)
                    for acc in accumulators:
                        acc.compare(rows, planes)
                else:
                    for start in range(0, rows.num_rows, _ANCHORS_AT_ONCE):
                        accumulators.append(
                            _TopKCandidates(
                                rows.slice(start, _ANCHORS_AT_ONCE), k, same_label
                            )
                        )
            yield from (acc.found() for acc in accumulators)

    # Tiles are small but CPU-heavy, so their partitions must not be coalesced by size.
    sorted_tiles = tiles.repartition(n_tasks, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_SIDE_KEYS, "id"
    )
    top_k_per_tile = map_batches(
        sorted_tiles, search_partition, "row long, band long, id long, score long"
    )
    return top_n_per_group(
        top_k_per_tile, ["row", "band"], [F.desc("score"), F.col("id")], k
    )


def _score_band(floor: Column, ceiling: Column) -> Column:
    return F.struct(
        floor.cast("long").alias("floor"), ceiling.cast("long").alias("ceiling")
    )


def _negative_score_bands(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's allowed score bands for negatives, one per positive, in rank order."""
    low, high = (
        F.col("score").cast("decimal(20, 0)") * F.lit(Decimal(percent) / 100)
        for percent in (config.min_percent, config.max_percent)
    )
    ranked_band = F.struct(
        "place", _score_band(F.ceil(low), F.floor(high)).alias("band")
    )
    return positives.groupBy("row").agg(
        F.sort_array(F.collect_list(ranked_band))["band"].alias("bands")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with the negative's `rank` and both scores.

    Each component x is quantized to floor(`scale` * x), and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, with ties broken by the smaller integer id. An anchor's positives are
    the top-ranked other rows with its label. A positive's negatives are the top-ranked rows with other labels
    that score from `min_percent` to `max_percent` of its score, so a positive that scores below zero has none.

    A row is dropped if its id, label or vector is null, or if a scaled component is null or non-finite.
    Finite components of any magnitude are scored exactly. A positive whose score is too large for a long
    (magnitude 2^63 - 2 or more) keeps its rank but produces no triplet. Shorter and empty vectors are
    zero-padded. Duplicate rows are counted separately. Other columns are ignored, and empty input
    returns an empty result. The cost is O(anchors * rows).
    """
    rows = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(label_column).cast("string").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        column(vector_column).cast("array<double>").alias("vector"),
    )
    with Steps() as steps:
        valid_rows = _pack_vectors(rows.dropna(), config.scale)
        packed = steps.store(
            valid_rows.withColumn("row", F.monotonically_increasing_id())
        )
        anchors = packed.filter("is_anchor")
        n_rows, n_anchors = packed.agg(F.count("*"), F.count_if("is_anchor")).first()
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        n_shards = max(n_cores, math.ceil(n_rows / config.shard_rows))
        n_tasks = n_shards * (
            1 + n_anchors * _ANCHOR_OVERHEAD_BYTES // config.block_bytes
        )
        config = replace(config, shard_rows=max(math.ceil(n_rows / n_shards), 1))

        unbounded_anchors = anchors.withColumn(
            "bands", F.array(_score_band(F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT)))
        )
        positive_tiles = _assign_tiles(
            unbounded_anchors, packed, F.col("label"), config, steps
        )
        positives = steps.store(
            _search_top_k(positive_tiles, config.n_positives, True, n_tasks)
        )

        banded_anchors = steps.store(
            anchors.join(_negative_score_bands(positives, config), "row")
        )
        negative_tiles = _assign_tiles(banded_anchors, packed, F.lit(""), config, steps)
        negatives = _search_top_k(negative_tiles, config.n_negatives, False, n_tasks)
        in_range_positives = positives.filter(F.abs("score") < _SCORE_LIMIT)
        pairs = in_range_positives.join(
            banded_anchors.select("row", F.col("id").alias("anchor_id")), "row"
        ).select(
            "row",
            (F.col("place") - 1).alias("band"),
            "anchor_id",
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        triplets = pairs.join(negatives, ["row", "band"]).select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return materialize(triplets)
