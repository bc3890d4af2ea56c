"""Tests for the Katz back-off model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_edge_case_rows, tokenize_words
from trendlake.llm.batches import map_batches
from trendlake.llm.katz import score_texts, plan_tasks_per_shard, train_katz
from trendlake.llm.katz_storage import load_katz, save_katz
from trendlake.llm.shards import BLOCK_SCHEMA, ShardRouter, pack, unpack_block

END, UNKNOWN = "", " "


def discount_counts(counts: Counter) -> dict:
    n = Counter(counts.values())

    def discount_ratio(r):
        if r > 5 or not n[1] or 6 * n[6] >= n[1]:
            return 1
        d = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (1 - 6 * n[6] / n[1])
        return d if 0 < d < 1 else 1

    return {key: count * discount_ratio(count) for key, count in counts.items()}


def extract_ngrams(text, n):
    """Return a (context, token) pair per token, where the context is the preceding n - 1 tokens."""
    padded = (*[END] * (n - 1), *tokenize_words(text), END)
    return [
        (padded[end - n : end - 1], padded[end - 1])
        for end in range(n, len(padded) + 1)
    ]


class ReferenceKatzModel:
    def __init__(self, texts, order=2):
        self.words = Counter(
            word for text in texts for word in [*tokenize_words(text), END]
        )
        self.order = order
        self.kept = defaultdict(dict, {(): {}})
        self.totals = Counter()
        for n in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, n)
            )
            for (context, word), count in discount_counts(counts).items():
                self.kept[context][word] = count
                self.totals[context] += counts[context, word]

    @cache
    def chance(self, word, context=()):
        if context not in self.kept:
            return self.chance(word, context[1:])
        discounted_counts = self.kept[context]
        total = self.totals[context]
        total += sum(discounted_counts.values()) == total
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        alpha = backoff_mass / (
            1
            - sum(
                self.chance(seen_word, context[1:]) for seen_word in discounted_counts
            )
        )
        return alpha * self.chance(word, context[1:])

    def row(self, doc_id, text):
        tokens = [*tokenize_words(text), END]
        denominator = self.words.total() + 0.5 * (len(self.words) + 1)
        return {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in self.words for token in tokens),
            "base_score": sum(
                math.log10((self.words[token] + 0.5) / denominator) for token in tokens
            ),
            "score": sum(
                math.log10(self.chance(w, context))
                for context, w in extract_ngrams(text, self.order)
            ),
        }


def make_zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(1, 400)]
    weights = [rank**-1.2 for rank in range(1, 400)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(30)))
        for _ in range(n_texts)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKatzModel(make_zipf_texts(1, 60), order=3)
    assert model.kept[()] != dict(model.words)
    unigram_contexts = [(word,) for word in [UNKNOWN, *list(model.words)[:25]]]
    for context in [
        (),
        *unigram_contexts,
        *list(model.kept)[-25:],
        (END, END),
        (UNKNOWN, "w1"),
    ]:
        assert sum(
            model.chance(word, context) for word in [*model.words, UNKNOWN]
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"head_words": 12, "head_pairs": 6, "tokens_per_shard": 250},
        {"head_words": 0, "tokens_per_shard": 600},
        {"order": 3, "head_words": 12},
        {"order": 4},
    ],
)
def test_scores_match_reference_regardless_of_sharding(documents, sizes):
    train_texts = [*make_zipf_texts(1, 70), None, "rare pair " * 9]
    eval_rows = [
        *enumerate(
            train_texts[:20]
            + make_zipf_texts(2, 25)
            + ["rare w1", "new words", train_texts[0]]
        ),
        (0, "W1 w2"),
    ]
    scores_df = score_texts(
        documents(eval_rows), train_katz(documents(train_texts), **sizes)
    )
    reference = ReferenceKatzModel(train_texts, sizes.get("order", 2))
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")),
        [reference.row(*row) for row in eval_rows],
    )


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("n_training", [0, 11])
def test_scores_edge_case_rows_even_with_empty_training_set(
    documents, odd_documents, n_training, order
):
    train_texts = [text for _, text in make_edge_case_rows()[:n_training]]
    model = train_katz(documents(train_texts), order=order)
    reference = ReferenceKatzModel(train_texts, order)
    assert_same_rows(
        collect_rows(score_texts(odd_documents, model).drop("perplexity")),
        [reference.row(*row) for row in make_edge_case_rows()],
    )
    assert collect_rows(score_texts(documents([]), model)) == []


@pytest.mark.parametrize("order", [2, 3])
def test_save_and_load_preserves_scores(spark, documents, tmp_path, order):
    train_texts = make_zipf_texts(1, 70)
    eval_rows = list(enumerate(make_zipf_texts(2, 25)))
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_katz(spark, path)
    model = train_katz(
        documents(train_texts), order=order, head_words=12, tokens_per_shard=250
    )
    save_katz(model, path)
    scores_df = score_texts(documents(eval_rows), load_katz(spark, path))
    reference = ReferenceKatzModel(train_texts, order)
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")),
        [reference.row(*row) for row in eval_rows],
    )
    with pytest.raises(FileExistsError):
        save_katz(model, path)


def test_hot_shard_gets_more_tasks_without_changing_scores(documents):
    train_texts = make_zipf_texts(1, 70)
    model = train_katz(documents(train_texts), head_pairs=6, tokens_per_shard=250)
    eval_rows = [
        (doc_id, text + " unseen" * 30)
        for doc_id, text in enumerate(make_zipf_texts(2, 700))
    ]
    *other_tasks, hot_shard_tasks = sorted(
        plan_tasks_per_shard(documents(eval_rows), model, 1_000)
    )
    assert (
        hot_shard_tasks > 15
        and hot_shard_tasks > 4 * max(other_tasks)
        and sum(other_tasks) > len(other_tasks)
    )
    scores_df = score_texts(documents(eval_rows), model, lookups_per_task=1_000)
    reference = ReferenceKatzModel(train_texts, 2)
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")),
        [reference.row(*row) for row in eval_rows],
    )


def test_routing_counts_and_tokens_through_relays_preserves_scores(documents):
    train_texts = [*make_zipf_texts(1, 70), None]
    eval_rows = [*enumerate(make_zipf_texts(2, 60)), (None, None), (0, "new")]
    sizes = {"head_words": 12, "head_pairs": 6, "tokens_per_shard": 150}
    model = train_katz(documents(train_texts), direct_shards=1, **sizes)
    scores_df = score_texts(documents(eval_rows), model, direct_shards=1)
    reference = ReferenceKatzModel(train_texts, 2)
    assert model.n_shards > 4
    assert_same_rows(
        collect_rows(scores_df.drop("perplexity")),
        [reference.row(*row) for row in eval_rows],
    )


def test_relays_deliver_all_rows_with_few_blocks_per_sender(spark):
    n_senders = 9
    n_rows = 600
    router = ShardRouter(30, direct_shards=8)

    def emit_blocks(batches):
        for sender in (
            sender_id for batch in batches for sender_id in batch["id"].to_pylist()
        ):
            values = np.arange(n_rows) + sender * n_rows
            yield router.send(values % router.n_shards, [values], kind=2)

    sent_df = map_batches(
        spark.range(0, n_senders, 1, n_senders), emit_blocks, BLOCK_SCHEMA
    )
    assert sent_df.count() == n_senders * 5
    blocks = router.deliver(sent_df).collect()
    received = sorted(
        (value, shard, kind)
        for shard, kind, block in blocks
        for value in unpack_block(block)[0]
    )
    assert received == [(value, value % 30, 2) for value in range(n_senders * n_rows)]


def test_block_round_trip_is_bit_exact():
    integers = np.array([0, -1, 2**63 - 1])
    doubles = np.array([0.1, -0.0, np.inf])
    first, second = unpack_block(pack([integers, doubles]))
    assert (first.tobytes(), second.tobytes()) == (
        integers.tobytes(),
        doubles.tobytes(),
    )
