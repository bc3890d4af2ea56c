"""A Katz backoff word n-gram model, trained on a full corpus and stored in partitioned tables.

This module implements the unigram and bigram orders that every model needs; `katz_orders` adds the
higher orders. The most frequent words form a bounded head vocabulary, which is broadcast and maps them
to small ids. All other (tail) words are identified by their hash and exist only in the tables.

* Bigrams ending in a tail word are sharded by that word, so its count can be summed within one shard.
* Bigrams ending in a head word are distributed across all shards by their first word.
* The most frequent bigrams are also broadcast and scored map-side.

As a result, frequent training n-grams never become hot keys, and shard size stays constant as the corpus
grows. A shard that receives many lookups during scoring, because the input is large or repeats a rare
word, is replicated across several tasks.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    sum_runs,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    reduce_runs,
)
from trendlake.llm.batches import map_batches, rebatch_by_text_bytes, sanitize_text
from trendlake.llm.katz_math import (
    Unigrams,
    log_totals_and_alphas,
    good_turing_discounts,
    lookup_discounts,
)
from trendlake.llm.katz_orders import backoff_score_terms, train_backoff_factors
from trendlake.llm.ngrams import Head, PairCounts, lookup_word_counts, hash_tokens
from trendlake.llm.shards import (
    BLOCK_SCHEMA,
    MAX_DIRECT_SHARDS,
    ShardRouter,
    build_block_batch,
    pack,
    iter_shard_blocks,
    unpack_block,
)
from trendlake.operators.joins import join_lookup
from trendlake.session import Steps, broadcast_if_small, materialize

# Block kinds, in the order a shard must process them.
_PAIRS, _OCCURRENCES, _SUMS = range(3)

_MERGE_THRESHOLD_ROWS = 1_500_000

# Sample one in this many texts to estimate lookups per shard. The estimate only affects the task count.
_SAMPLE_ONE_IN = 32
_MIN_LOOKUPS_PER_TASK = 50_000

# Each task sends its tokens to at most this many replicas of a shard, to keep its blocks large.
_COPIES_PER_SENDER = 8

_PAIR_TABLE_SCHEMA = (
    f"{BLOCK_SCHEMA}, histogram array<struct<count long, n_pairs long>>"
)
_CONTEXT_TABLE_SCHEMA = "context long, log_total double, log_alpha double"

_TERM_COLUMNS = (
    "key",
    "context",
    "n_seen",
    "n_unseen",
    "n_texts",
    "n_tokens",
    "n_known",
    "base_score",
    "score",
)


def _assign_shards(ids: np.ndarray, n_shards: int) -> np.ndarray:
    return (splitmix64(ids) % np.uint64(n_shards)).astype(np.int64)


def _assign_pair_shards(
    contexts: np.ndarray, words: np.ndarray, n_shards: int
) -> np.ndarray:
    return _assign_shards(
        np.where(words < 0, words, (words << 32) + contexts), n_shards
    )


def _min_count_threshold(count_of_counts: Mapping[int, int], limit: int) -> int:
    """Return the lowest count threshold that retains at most `limit` items."""
    n_items = 0
    for count in sorted(count_of_counts, reverse=True):
        n_items += count_of_counts[count]
        if n_items > limit:
            return count + 1
    return 1


class Common(NamedTuple):
    """Lookup tables broadcast to every scoring task alongside the head vocabulary."""

    unigrams: Unigrams
    freed: np.ndarray
    pairs: np.ndarray
    log_totals: np.ndarray
    log_alphas: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    """The materialized `pairs` (one block per shard) and `contexts` tables, plus bounded broadcast data.

    A model with `order` greater than 2 also has a `factors` table.
    """

    pairs: DataFrame
    contexts: DataFrame
    n_shards: int
    head: Broadcast
    common: Broadcast
    order: int = 2
    factors: DataFrame | None = None

    @property
    def n_tokens(self) -> int:
        return self.common.value.unigrams.n_tokens


def _merge_word_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns(["word", "count"]).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated over as many batches as safely fit in memory."""
    buffer = []
    for batch in rebatch_by_text_bytes(batches):
        hashes, codes, _ = hash_tokens(batch["text"])
        buffer.append(
            pa.table(
                {"word": hashes, "count": np.bincount(codes, minlength=len(hashes))}
            )
        )
        if sum(map(len, buffer)) > _MERGE_THRESHOLD_ROWS:
            yield from _merge_word_counts(buffer)
            buffer = []
    yield from _merge_word_counts(buffer) if buffer else ()


def _build_head_and_unigrams(
    texts: DataFrame, head_words: int
) -> tuple[Head, Unigrams]:
    partial_counts = map_batches(texts, _count_words, "word long, count long").filter(
        F.col("count") > 0
    )
    with Steps() as steps:
        vocabulary = steps.store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: N tokens have at most sqrt(2N) distinct counts.
        histogram = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
        top_words = vocabulary.filter(
            F.col("count") >= _min_count_threshold(histogram, head_words)
        ).toArrow()
    hashes, counts = (
        values.to_numpy()
        for values in top_words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
    )
    ranks = np.argsort(hashes)
    return Head(hashes[ranks], ranks, counts), Unigrams.from_histogram(histogram)


def _count_pairs(
    head: Broadcast, routes: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        contexts, words, _ = head.value.pairs(batch["text"])
        pair_counts = PairCounts.summed(contexts, words, np.ones(len(words), np.int64))
        yield routes.send(
            _assign_pair_shards(*pair_counts[:2], routes.n_shards), pair_counts
        )


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial bigram counts into one block per shard, with a histogram of its counts."""
    for shard, blocks in iter_shard_blocks(batches):
        buffer, n_unmerged = [], 0
        for _, columns in blocks:
            buffer.append(columns)
            n_unmerged += columns.shape[1]
            if n_unmerged > _MERGE_THRESHOLD_ROWS:
                buffer = [PairCounts.summed(*np.hstack(buffer))]
                n_unmerged = 0
        merged = PairCounts.summed(*np.hstack(buffer))
        histogram = pa.StructArray.from_arrays(
            np.unique(merged[2], return_counts=True), ["count", "n_pairs"]
        )
        block_batch = build_block_batch([shard], _PAIRS, [pack(merged)])
        yield block_batch.append_column(
            "histogram", pa.ListArray.from_arrays([0, len(histogram)], histogram)
        )


def _unpack_pair_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        unpack_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def _sum_by_id(ids: np.ndarray, values: Iterable[np.ndarray]) -> list[np.ndarray]:
    encoded = pa.array(ids).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    sort_order = np.argsort(unique_ids)
    return [
        unique_ids[sort_order],
        *(np.bincount(indices, weights)[sort_order] for weights in values),
    ]


def _partial_context_sums(
    head: Broadcast,
    unigrams: Unigrams,
    freed: np.ndarray,
    routes: ShardRouter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial sums of count, discount and lower-order probability by context."""
    for contexts, words, counts in _unpack_pair_blocks(batches):
        word_counts = lookup_word_counts(
            words, *PairCounts(contexts, words, counts).word_counts(head.value)
        )
        sums = _sum_by_id(
            contexts,
            (counts, lookup_discounts(counts, freed), unigrams.chances(word_counts)),
        )
        yield routes.send(_assign_shards(sums[0], routes.n_shards), sums)


def _merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, blocks in iter_shard_blocks(batches):
        columns = np.hstack([block for _, block in blocks])
        contexts, *sums = _sum_by_id(columns[0], columns[1:].view(np.float64))
        yield pa.record_batch(
            [contexts, *log_totals_and_alphas(*sums)],
            ["context", "log_total", "log_alpha"],
        )


def _filter_frequent_pairs(
    least_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in _unpack_pair_blocks(batches):
        mask = (columns[2] >= least_count) & (columns[0] >= 0) & (columns[1] >= 0)
        yield pa.record_batch(
            [values[mask] for values in columns], ["context", "word", "count"]
        )


def train_katz(
    docs: DataFrame,
    *,
    order: int = 2,
    head_words: int = 1 << 20,
    head_pairs: int = 1 << 19,
    tokens_per_shard: int = 4_000_000,
    direct_shards: int = MAX_DIRECT_SHARDS,
    text_column: str = "text",
) -> KatzModel:
    """Train a Katz backoff model on all n-grams of up to `order` words, without count pruning.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end-of-text token; a null
    text has only that token. The four size parameters control how counts are partitioned and shuffled,
    and do not affect scores. A model trained on empty input treats every token as the unknown word,
    with probability 1.

    Bigrams are shuffled as compressed blocks. Longer n-grams are shuffled as rows, which is several
    times more expensive.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(sanitize_text(text_column).alias("text"))
    head, unigrams = _build_head_and_unigrams(texts, head_words)
    n_shards = unigrams.n_tokens // tokens_per_shard + 1
    broadcast_head = broadcast(head)
    routes = ShardRouter(n_shards, direct_shards)

    partial_counts = map_batches(
        texts, partial(_count_pairs, broadcast_head, routes), BLOCK_SCHEMA
    )
    pairs = materialize(
        map_batches(routes.deliver(partial_counts), _merge_pairs, _PAIR_TABLE_SCHEMA)
    )
    histogram = dict(
        pairs.select(F.inline("histogram")).groupBy("count").sum("n_pairs").collect()
    )
    pairs = pairs.drop("histogram")
    discounts = good_turing_discounts(histogram)

    sums = map_batches(
        pairs,
        partial(_partial_context_sums, broadcast_head, unigrams, discounts, routes),
        BLOCK_SCHEMA,
    )
    contexts = materialize(
        map_batches(routes.deliver(sums), _merge_contexts, _CONTEXT_TABLE_SCHEMA)
    )

    head_contexts = contexts.filter(F.col("context") >= 0).toArrow().sort_by("context")
    filter_pairs = partial(
        _filter_frequent_pairs, _min_count_threshold(histogram, head_pairs)
    )
    frequent_pairs = map_batches(
        pairs, filter_pairs, "context long, word long, count long"
    ).toArrow()
    frequent_pairs = PairCounts.summed(
        *(values.to_numpy() for values in frequent_pairs)
    )
    log_columns = (
        head_contexts[name].to_numpy() for name in ("log_total", "log_alpha")
    )
    broadcast_tables = broadcast(
        Common(unigrams, discounts, frequent_pairs, *log_columns)
    )
    factors = train_backoff_factors(texts, order) if order > 2 else None
    return KatzModel(
        pairs, contexts, n_shards, broadcast_head, broadcast_tables, order, factors
    )


def _log_probabilities(
    tables: Common,
    contexts: np.ndarray,
    pair_counts: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return log10 P(word | context) for each token. Factors for tail contexts are joined in later."""
    is_seen, in_head = pair_counts > 0, contexts >= 0
    unscaled_probs = np.where(
        is_seen,
        pair_counts - lookup_discounts(pair_counts, tables.freed),
        tables.unigrams.chances(word_counts),
    )
    log_probs = np.log10(unscaled_probs)
    head_ids = contexts[in_head]
    log_probs[in_head] += np.where(
        is_seen[in_head], -tables.log_totals[head_ids], tables.log_alphas[head_ids]
    )
    return log_probs


def _count_shard_lookups(
    head: Broadcast, shared: Broadcast, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequent_pairs = PairCounts(*shared.value.pairs)
    for batch in rebatch_by_text_bytes(batches):
        contexts, words, _ = head.value.pairs(batch["text"])
        is_remote = frequent_pairs.of_pairs(contexts, words) == 0
        shard_counts = np.unique(
            _assign_pair_shards(contexts[is_remote], words[is_remote], n_shards),
            return_counts=True,
        )
        yield pa.record_batch(list(shard_counts), ["shard", "count"])


def plan_tasks_per_shard(
    texts: DataFrame, model: KatzModel, lookups_per_task: int
) -> np.ndarray:
    """Estimate how many tasks each shard needs to score `texts`, which has `doc_id` and `text` columns."""
    sample = texts.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLE_ONE_IN)) == 0
    ).select("text")
    count_lookups = partial(
        _count_shard_lookups, model.head, model.common, model.n_shards
    )
    lookup_counts = map_batches(sample, count_lookups, "shard long, count long")
    shards, counts = lookup_counts.groupBy("shard").sum("count").toArrow()
    loads = _SAMPLE_ONE_IN * np.bincount(
        shards.to_numpy(), counts.to_numpy(), model.n_shards
    )
    load_per_core = max(
        loads.sum() / texts.sparkSession.sparkContext.defaultParallelism,
        _MIN_LOOKUPS_PER_TASK,
    )
    return np.maximum(np.ceil(loads / min(lookups_per_task, load_per_core)), 1).astype(
        np.int64
    )


def _replicate_pair_blocks(model: KatzModel, n_tasks: np.ndarray) -> DataFrame:
    """Replicate each bigram block once per task of its shard, replacing `shard` with the task id."""
    tasks = pa.table(
        {
            "shard": lengths_to_run_ids(n_tasks),
            "task": np.arange(n_tasks.sum(), dtype=np.int32),
        }
    )
    tasks_df = broadcast_if_small(model.pairs.sparkSession.createDataFrame(tasks))
    return model.pairs.join(tasks_df, "shard").select(
        F.col("task").alias("shard"), "kind", "block"
    )


def _score_or_route_tokens(
    head: Broadcast,
    shared: Broadcast,
    n_tasks: np.ndarray,
    routes: ShardRouter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score tokens covered by the broadcast tables map-side, and route the rest to their shards."""
    tables = shared.value
    task_offsets = lengths_to_offsets(n_tasks)
    frequent_pairs = PairCounts(*tables.pairs)
    replica_offset = TaskContext.get().partitionId() * _COPIES_PER_SENDER
    for batch in rebatch_by_text_bytes(batches):
        contexts, words, lengths = head.value.pairs(batch["text"])
        keys = batch["key"].to_numpy()
        in_head = words >= 0
        word_counts = lookup_word_counts(
            words, np.empty(0, np.int64), head.value.counts
        )
        pair_counts = frequent_pairs.of_pairs(contexts, words)
        is_local, scores = pair_counts > 0, np.zeros(len(words))
        scores[is_local] = _log_probabilities(
            tables, contexts[is_local], pair_counts[is_local], word_counts[is_local]
        )
        base_scores = tables.unigrams.add_half_logs(word_counts) * in_head
        sums = (
            keys,
            lengths,
            sum_runs(in_head, lengths),
            *(reduce_runs(np.add, values, lengths) for values in (base_scores, scores)),
        )
        yield build_block_batch(
            _assign_shards(keys[:1], task_offsets[-1]), _SUMS, [pack(sums)]
        )
        remote_tokens = (
            keys[lengths_to_run_ids(lengths)[~is_local]],
            contexts[~is_local],
            words[~is_local],
        )
        shards = _assign_pair_shards(*remote_tokens[1:], len(n_tasks))
        replicas = (replica_offset + remote_tokens[0] % _COPIES_PER_SENDER) % n_tasks[
            shards
        ]
        yield routes.send(task_offsets[shards] + replicas, remote_tokens, _OCCURRENCES)


def _make_terms_batch(keys: np.ndarray, **overrides: np.ndarray) -> pa.RecordBatch:
    zeros = {
        name: np.zeros(len(keys), np.float64 if name.endswith("score") else np.int64)
        for name in _TERM_COLUMNS
    }
    return pa.record_batch(zeros | overrides | {"key": keys})


def _local_score_terms(columns: np.ndarray) -> pa.RecordBatch:
    """Convert map-side partial sums into score terms, one row per text."""
    (keys, n_tokens, n_known), (base_score, score) = columns[:3], columns[3:].view(
        np.float64
    )
    counts = {"n_texts": np.ones_like(keys), "n_tokens": n_tokens, "n_known": n_known}
    return _make_terms_batch(keys, **counts, base_score=base_score, score=score)


def _token_terms(
    tables: Common,
    columns: np.ndarray,
    pair_counts: np.ndarray,
    word_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield score terms for a block of tokens: per-text sums, then one row per token with a tail context."""
    keys, contexts, words = columns
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    is_tail_word = words < 0
    yield _make_terms_batch(
        keys[starts],
        n_known=np.add.reduceat(
            is_tail_word & (word_counts > 0), starts, dtype=np.int64
        ),
        base_score=np.add.reduceat(
            tables.unigrams.add_half_logs(word_counts) * is_tail_word, starts
        ),
        score=np.add.reduceat(
            _log_probabilities(tables, contexts, pair_counts, word_counts), starts
        ),
    )
    is_tail_context = contexts < 0
    n_seen = (pair_counts[is_tail_context] > 0).astype(np.int64)
    yield _make_terms_batch(
        keys[is_tail_context],
        context=contexts[is_tail_context],
        n_seen=n_seen,
        n_unseen=1 - n_seen,
    )


def _score_shard(
    head: Broadcast, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield terms that sum to each text's metrics. Rows with a tail `context` still need its factor."""
    for _, blocks in iter_shard_blocks(batches):
        # Default to an empty table for shards that received no bigrams during training.
        for kind, columns in chain([(_PAIRS, np.empty((3, 0), np.int64))], blocks):
            if kind == _PAIRS:
                pairs = PairCounts(*columns)
                known_words = pairs.word_counts(head.value)
            elif kind == _SUMS:
                yield _local_score_terms(columns)
            else:
                word_counts = lookup_word_counts(columns[2], *known_words)
                yield from _token_terms(
                    shared.value, columns, pairs.of_pairs(*columns[1:]), word_counts
                )


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    *,
    lookups_per_task: int = 8_000_000,
    direct_shards: int = MAX_DIRECT_SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

    `score` is the model's log10 probability of the full text, including the end-of-text token, and
    `base_score` is the same under an add-one-half unigram model. `n_known` counts the tokens that were
    seen in training.

    A null text is scored as an empty string. The metrics depend only on the text, so ids may be null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    text = sanitize_text(text_column)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(text).alias("key"),
        text.alias("text"),
    )
    n_tasks = plan_tasks_per_shard(texts, model, lookups_per_task)
    routes = ShardRouter(int(n_tasks.sum()), direct_shards)
    routed_blocks = map_batches(
        texts.drop("doc_id"),
        partial(_score_or_route_tokens, model.head, model.common, n_tasks, routes),
        BLOCK_SCHEMA,
    )
    schema = ", ".join(
        f"{name} {'double' if name.endswith('score') else 'long'}"
        for name in _TERM_COLUMNS
    )
    shards = routes.deliver(routed_blocks, _replicate_pair_blocks(model, n_tasks))
    terms = materialize(
        map_batches(shards, partial(_score_shard, model.head, model.common), schema),
        compression="zstd",
    )

    # An unseen context has no row in the context table, so its backoff weight is 1.
    tail_terms = terms.filter(F.col("context") < 0).select(
        "key", "context", "n_seen", "n_unseen"
    )
    factor = F.col("n_unseen") * F.col("log_alpha") - F.col("n_seen") * F.col(
        "log_total"
    )
    tail_contexts = model.contexts.filter(F.col("context") < 0)
    factors = join_lookup(tail_terms, tail_contexts, ["context"]).select(
        "key", factor.alias("score")
    )
    if model.factors is not None:
        factors = factors.union(
            backoff_score_terms(texts.drop("doc_id"), model.factors, model.order)
        )
    all_terms = terms.filter(F.col("context") == 0).unionByName(
        factors, allowMissingColumns=True
    )
    # Duplicate texts share a key and contribute identical terms, so divide by the number of copies.
    n_copies = F.sum("n_texts")
    metrics = all_terms.groupBy("key").agg(
        *(
            F.call_function("div", F.sum(name), n_copies).alias(name)
            for name in ("n_tokens", "n_known")
        ),
        *((F.sum(name) / n_copies).alias(name) for name in ("base_score", "score")),
    )
    scored = join_lookup(texts.drop("text"), metrics, ["key"]).drop("key")
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
