"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Convert each text to a set of word shingles, and each set to a signature: its minimum under each of
   many universal hash functions. Identical sets collapse to one node, so exact duplicates add no work.
2. Assign nodes whose signatures agree on a whole band to the same LSH bucket.
3. Compare full signatures within each bucket. The connected components are the candidate clusters.
4. Re-read only the candidates' texts and compute exact Jaccard similarity within each cluster.
   Large, sparsely connected clusters are compared bucket by bucket instead.
5. Find the connected components of the verified links by alternating large-star and small-star steps.

There are no false positives. With the default bands, the false negative rate for a pair at the threshold
is about 3 in a million at 80 percent, and 1 in 10 million at 85; it falls quickly above the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    find,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_words,
)
from trendlake.llm.batches import (
    get_ddl_type,
    map_batches,
    rebatch_by_text_bytes,
    unique_column_name,
    sanitize_text,
)
from trendlake.llm.tiles import (
    BLOCK_BYTES,
    MIN_WEIGHT,
    label_components,
    assign_component_ids,
    spanning_links,
)
from trendlake.operators.joins import join_lookup
from trendlake.session import Steps, broadcast_if_small, materialize

# Probability that the signature comparison rejects a pair that is exactly at the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-7

# The first few bands find most links of a sparse cluster, so most buckets of later bands can be skipped.
_EARLY_BANDS = 3

# Chunk sizes, in shingles, for hashing and for matrix multiplication.
_HASHED_AT_ONCE, _MULTIPLIED_AT_ONCE = 512, 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 1
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"Not a possible search: {self}")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions, taken from the far lower tail of the binomial."""
        n, p = self.n_hashes, self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= _SIGNATURE_MISS_PROBABILITY for probability in cdf)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_words` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that its shingles don't extend into the next one.
    starts = lengths_to_offsets(words.lengths + shingle_words - 1)
    word_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    word_hashes[concat_ranges(starts[:-1], words.lengths)] = hash_strings(
        words.vocabulary
    )[words.codes]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        shingle_hashes = splitmix64(
            shingle_hashes + word_hashes[shift : shift + starts[-1]]
        )
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def compute_signatures(sets: list[np.ndarray], config: MinHashConfig) -> np.ndarray:
    """Compute each set's MinHash signature using strongly universal multiply-add-shift hash functions."""
    multipliers, addends = np.random.default_rng(config.seed).integers(
        0, 2**64, (2, config.n_hashes, 1), np.uint64
    )
    signatures = np.full((len(sets), config.n_hashes), 2**64 - 1, np.uint64)
    for signature, shingles in zip(signatures, sets):
        keys = shingles >> np.uint64(32)
        for start in range(0, len(keys), _HASHED_AT_ONCE):
            hashed = multipliers * keys[start : start + _HASHED_AT_ONCE]
            hashed += addends
            np.minimum(signature, hashed.min(axis=1), out=signature)
    return signatures >> np.uint64(32)


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            signatures = compute_signatures(sets, config)
            buckets = splitmix64(np.arange(1, config.bands + 1))
            for row in signatures.reshape(
                len(sets), config.band_rows, config.bands
            ).swapaxes(0, 1):
                buckets = splitmix64(buckets + row)
            bucket_offsets = np.arange(len(sets) + 1, dtype=np.int32) * config.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.array(
                        [len(shingles) for shingles in sets], np.int64
                    ),
                    "fingerprint": pa.array(
                        [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
                    ),
                    "signature": pa.array(
                        [row.tobytes() for row in signatures.astype(np.uint8)]
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        bucket_offsets, buckets.ravel().view(np.int64)
                    ),
                }
            )

    schema = (
        f"doc_id {get_ddl_type(texts, 'doc_id')}, text_hash long, n_shingles long, "
        "fingerprint binary, signature binary, buckets array<long>"
    )
    return map_batches(texts, sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty set, with its minimum id and a `source` row for its text."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(
                F.struct(
                    F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
                )
            ).alias("source"),
            F.count("*").alias("n_copies"),
            F.first("signature").alias("signature"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return the nodes of each bucket that has more than one, with their signatures."""
    node_buckets = sets.select("node", F.explode("buckets").alias("group"))
    shared_buckets = (
        node_buckets.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    signatures = sets.select(
        "node", F.col("signature").alias("payload"), F.lit(MIN_WEIGHT).alias("weight")
    )
    return join_lookup(node_buckets, shared_buckets, ["group"], "semi").join(
        signatures, "node"
    )


def _signatures_agree(
    min_agreement: int, left: list[bytes], right: list[bytes]
) -> np.ndarray:
    a, b = (
        np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1)
        for side in (left, right)
    )
    match_counts = [
        (a[start : start + 64, None] == b).sum(axis=2, dtype=np.int32)
        for start in range(0, len(a), 64)
    ]
    return np.concatenate(match_counts) >= min_agreement


def _matches_document(doc_key: Column, doc_id: Column, text_hash: Column) -> Column:
    return doc_key["doc_id"].eqNullSafe(doc_id) & (doc_key["text_hash"] == text_hash)


def _cluster_members(
    texts: DataFrame, sets: DataFrame, clusters: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the candidates in each cluster, with their full shingle sets."""
    candidates = clusters.join(sets, "node").select(
        "node", F.col("component").alias("group"), "source"
    )
    is_source = _matches_document(F.col("source"), F.col("doc_id"), F.col("text_hash"))
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidates)), is_source
    ).select("node", "group", "text")

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            payloads = [
                shingles.tobytes()
                for shingles in shingle_sets(batch["text"], config.shingle_words)
            ]
            yield batch.select(["node", "group"]).append_column(
                "payload", pa.array(payloads)
            )

    members = map_batches(
        candidate_texts.dropDuplicates(["node"]),
        shingle_batches,
        "node long, group long, payload binary",
    )
    return members.withColumn(
        "weight", F.greatest(F.octet_length("payload"), F.lit(MIN_WEIGHT))
    )


def _incidence_matrices(
    sets: list[np.ndarray], shared_shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of sets by shared shingles, in column chunks of bounded width."""
    found, columns = find(shared_shingles, np.concatenate(sets))
    order = np.argsort(columns)
    rows = lengths_to_run_ids([len(shingles) for shingles in sets])[found][order]
    columns = columns[order]
    for start, end in pairwise(
        [*range(0, len(shared_shingles), _MULTIPLIED_AT_ONCE), len(shared_shingles)]
    ):
        chunk = slice(*np.searchsorted(columns, (start, end)))
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        yield matrix


def _meets_jaccard_threshold(
    min_percent: int, left: list[bytes], right: list[bytes]
) -> np.ndarray:
    a, b = (
        [np.frombuffer(payload, np.uint64) for payload in side]
        for side in (left, right)
    )
    if left is right:
        all_shingles = np.sort(np.concatenate(a))
    else:
        all_shingles = np.sort(
            np.concatenate([_sorted_unique(np.concatenate(side)) for side in (a, b)])
        )
    shared_shingles = _sorted_unique(
        all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
    )
    intersection = np.zeros((len(a), len(b)), np.int64)
    for matrix_a, matrix_b in zip(
        _incidence_matrices(a, shared_shingles), _incidence_matrices(b, shared_shingles)
    ):
        intersection += (matrix_a @ matrix_b.T).astype(np.int64)
    union = (
        np.add.outer(
            [len(shingles) for shingles in a], [len(shingles) for shingles in b]
        )
        - intersection
    )
    return 100 * intersection >= min_percent * union


def _unresolved_buckets(node_buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` of the buckets spanning multiple components. Buckets with the same nodes share a `group`."""
    component = F.coalesce("component", "node")
    buckets = (
        node_buckets.join(components, "node", "left")
        .groupBy("cluster", "bucket")
        .agg(
            (F.min(component) < F.max(component)).alias("is_open"),
            F.bit_xor(F.xxhash64("node")).alias("group"),
        )
    )
    unresolved = join_lookup(
        node_buckets, buckets.filter("is_open"), ["cluster", "bucket"]
    )
    return unresolved.select("group", "node").distinct()


def _verify_candidate_links(
    members: DataFrame, sets: DataFrame, config: MinHashConfig, steps: Steps
) -> DataFrame:
    """Return spanning links between candidates whose exact Jaccard similarity meets the threshold.

    A cluster is sparse if its buckets yield fewer pairs than an all-pairs comparison, as in a long chain
    of revisions. Large sparse clusters are verified per bucket to avoid needless quadratic work.
    """

    def verify_groups(groups: DataFrame) -> DataFrame:
        return spanning_links(
            groups,
            partial(_meets_jaccard_threshold, config.min_percent),
            config.block_bytes,
        )

    cluster_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("weight").alias("total")
    )
    large_clusters = steps.store(
        cluster_sizes.filter(F.col("total") > config.block_bytes)
    )
    if large_clusters.isEmpty():
        return verify_groups(members)
    node_buckets = (
        members.join(large_clusters, "group")
        .join(sets, "node")
        .select(
            "node",
            F.col("group").alias("cluster"),
            "size",
            F.posexplode("buckets").alias("band", "bucket"),
        )
    )
    n_pairs = F.sum(F.pow("count", 2)).alias("n_pairs")
    pair_counts = (
        node_buckets.groupBy("cluster", "size", "bucket")
        .count()
        .groupBy("cluster", "size")
        .agg(n_pairs)
    )
    sparse_clusters = steps.store(
        pair_counts.filter(F.col("n_pairs") < F.pow("size", 2)).select("cluster")
    )
    if sparse_clusters.isEmpty():
        return verify_groups(members)
    links = steps.store(
        verify_groups(members.join(sparse_clusters.toDF("group"), "group", "anti"))
    )
    node_buckets = steps.store(node_buckets.join(sparse_clusters, "cluster", "semi"))
    is_early_band = F.col("band") < _EARLY_BANDS
    for band_filter in (is_early_band, ~is_early_band):
        buckets = _unresolved_buckets(
            node_buckets.filter(band_filter), label_components(links)
        )
        regrouped = steps.store(buckets.join(members.drop("group"), "node"))
        links = links.unionByName(steps.store(verify_groups(regrouped)))
    return links


def _find_duplicate_components(
    docs: DataFrame, config: MinHashConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and the distinct shingle sets labelled with their connected component."""
    text = sanitize_text(text_column)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, config))
    sets = materialize(_deduplicate_sets(sketches))

    signatures_agree = partial(_signatures_agree, config.min_agreement)
    with Steps() as steps:
        bucket_members = steps.store(_bucket_members(sets))
        clusters = label_components(
            spanning_links(bucket_members, signatures_agree, config.block_bytes)
        )
        members = steps.advance(_cluster_members(texts, sets, clusters, config))
        links = _verify_candidate_links(members, sets, config, steps)
        return sketches, assign_component_ids(sets.drop("signature", "buckets"), links)


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is ASCII-lower-cased and split on ASCII whitespace. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `min_percent` percent. `component_id` is the minimum id
    in the connected component, and `kept` is true if it equals the document's own id.

    A null text or one without words has an empty set and no links. Rows that share an id are each compared
    by their own text. Null ids sort last. Other columns are ignored, and empty input produces empty
    output. Texts of any length are compared by their full shingle sets.
    """
    sketches, sets = _find_duplicate_components(docs, config, id_column, text_column)
    labelled = join_lookup(
        sketches, sets.select("fingerprint", "component_id"), ["fingerprint"], "left"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each component, with all its columns.

    Rows with the same id and text are also reduced to one. Null texts and texts without words belong to
    no component and are all kept.
    """
    sketches, sets = _find_duplicate_components(docs, config, id_column, text_column)
    sets = materialize(sets.select("fingerprint", "component", "source", "n_copies"))
    representatives = (
        sets.groupBy("component")
        .agg(F.min("source").alias("winner"), F.sum("n_copies").alias("size"))
        .filter(F.col("size") > 1)
    )
    duplicate_sets = join_lookup(sets, representatives, ["component"]).select(
        "fingerprint", "winner"
    )
    decisions = (
        join_lookup(sketches, duplicate_sets, ["fingerprint"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.bool_or(
                _matches_document(F.col("winner"), F.col("doc_id"), F.col("text_hash"))
            ).alias("wins"),
            F.count("*").alias("n_rows"),
        )
        .filter(~F.col("wins") | (F.col("n_rows") > 1))
    )
    decision_column = unique_column_name(docs, "verdict")
    decision = F.col(decision_column)
    decisions = materialize(
        decisions.select(F.struct("doc_id", "text_hash", "wins").alias(decision_column))
    )
    join_condition = _matches_document(
        decision, column(id_column), F.xxhash64(sanitize_text(text_column))
    )
    unique_docs = docs.join(broadcast_if_small(decisions), join_condition, "anti")
    repeated_representatives = decisions.filter(decision["wins"])
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(broadcast_if_small(repeated_representatives), join_condition)
        .dropDuplicates([decision_column])
        .drop(decision_column)
    )
