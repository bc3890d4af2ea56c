"""Tests for the language, boosted-tree and rule learners against naive reference loops on synthetic data."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import prose
from trendlake.llm import language
from trendlake.llm.arrays import splitmix64
from trendlake.llm.language import (
    DIMENSION,
    N_BUCKETS,
    LanguageModel,
    train_language_model,
)
from trendlake.llm.quality_classifier import fit_trees
from trendlake.llm.quality_rules import learn_rules
from trendlake.llm.statistics import FEATURES

FEATURE_NAMES = list(FEATURES)


def subword_buckets(text: str) -> list[int]:
    words = filter(
        None, (re.sub(r"[\W\d_]", "", word.lower()) for word in text.split())
    )
    padded_words = [f"<{word}>".encode() for word in words]
    ngrams = [
        word[start : start + n]
        for word in padded_words
        for n in (2, 3, 4)
        for start in range(len(word) - n + 1)
    ]
    return (
        splitmix64(np.array([int.from_bytes(ngram, "big") for ngram in ngrams]))
        % N_BUCKETS
    ).tolist()


def softmax(logits) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def test_language_prediction_is_softmax_of_mean_subword_logits():
    logits = np.random.default_rng(1).normal(0, 3, (3, N_BUCKETS)).astype(np.float32)
    model = LanguageModel(
        ["de", "en", "es"], logits, np.ones(N_BUCKETS, bool), 0.5, 0.25, longest=40
    )
    texts = ["a", "It's ÉTÉ, 42 times!", "to to to be", prose(random.Random(1), 300)]
    for text, prediction in zip(texts, model.identify(pa.array(texts)).to_pylist()):
        buckets = subword_buckets(text)
        probs = softmax(
            logits[:, buckets].mean(axis=1) * 0.5 * min(len(buckets), 40) ** 0.25
        )
        assert prediction["lang"] == model.languages[probs.argmax()]
        assert prediction["score"] == pytest.approx(probs.max(), rel=1e-5)
    assert (
        model._replace(bucket_logits=0 * logits)
        .identify(pa.array(["tie"]))[0]["lang"]
        .as_py()
        == "de"
    )


def test_sgd_matches_per_passage_gradient_updates(monkeypatch):
    monkeypatch.setattr(language, "_MIN_STEPS", 4)
    passages = ["the thing", "sch ung ich", "que ado", "th th"]
    classes = np.array([1, 0, 2, 1])
    bucket_logits, trained_mask = language._fit_sgd(
        pa.array(passages), classes, 3, 1, np.random.default_rng(1)
    )

    rng = np.random.default_rng(1)
    weights = np.zeros((DIMENSION, 3))
    embeddings = rng.uniform(-1 / DIMENSION, 1 / DIMENSION, (N_BUCKETS, DIMENSION))
    for learning_rate in (0.5, 0.375, 0.25, 0.125):
        old_embeddings = embeddings.copy()
        old_weights = weights.copy()
        for sample_index in rng.integers(len(passages), size=64):
            buckets = subword_buckets(passages[sample_index])
            hidden = old_embeddings[buckets].mean(axis=0)
            error = np.eye(3)[classes[sample_index]] - softmax(hidden @ old_weights)
            weights += learning_rate / 8 * np.outer(hidden, error)
            for bucket in buckets:
                embeddings[bucket] += learning_rate * old_weights @ error / len(buckets)
    assert set(np.flatnonzero(trained_mask)) == set(subword_buckets(" ".join(passages)))
    assert bucket_logits.T[trained_mask] == pytest.approx(
        (embeddings @ weights)[trained_mask], abs=1e-6
    )


def test_learns_language_with_only_very_long_texts(spark, some_prose):
    rows = [(some_prose(9_000, "de"), "de") for _ in range(3)] + [
        (some_prose(50), "en") for _ in range(50)
    ]
    docs_df = spark.createDataFrame(rows, "text string, lang string")
    model = train_language_model(docs_df, max_sample_chars=60_000)
    predictions = model.identify(pa.array([some_prose(30, "de"), some_prose(30)]))
    assert predictions.field("lang").to_pylist() == ["de", "en"]


def make_low_cardinality_examples(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labeled examples with four low-cardinality features, so every possible split is a bin edge."""
    rng = np.random.default_rng(seed)
    features = np.zeros((600, len(FEATURE_NAMES)))
    features[:, FEATURE_NAMES.index("n_words")] = 100
    feature_indices = [
        i
        for i, name in enumerate(FEATURE_NAMES)
        if name not in ("n_words", "repeat_word_share")
    ][:4]
    features[:, feature_indices] = values = rng.integers(0, 7, (600, 4))
    is_bad = (values[:, 0] > 5) | ((values[:, 1] < 3) & (values[:, 2] < 2))
    return features, ~is_bad ^ (rng.random(600) < 0.05)


def enumerate_splits(features: np.ndarray) -> list[np.ndarray]:
    """Return a `feature > value` mask for each feature and each of its distinct values except the maximum."""
    return [column > value for column in features.T for value in np.unique(column)[:-1]]


def test_trees_match_exhaustive_split_search():
    features, is_good = make_low_cardinality_examples(1)

    def grow_leaves(node_mask: np.ndarray, depth: int) -> list[np.ndarray]:
        def leaf_score(mask: np.ndarray) -> float:
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 2)

        best_split = max(
            enumerate_splits(features),
            key=lambda split: leaf_score(node_mask & split)
            + leaf_score(node_mask & ~split),
        )
        if (
            not depth
            or leaf_score(node_mask & best_split)
            + leaf_score(node_mask & ~best_split)
            - leaf_score(node_mask)
            <= 1
        ):
            return [node_mask]
        return grow_leaves(node_mask & best_split, depth - 1) + grow_leaves(
            node_mask & ~best_split, depth - 1
        )

    margins = np.full(
        len(is_good), math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    )
    for _ in range(5):
        probs = 1 / (1 + np.exp(-margins))
        gradient, hessian = is_good - probs, probs * (1 - probs)
        for leaf in grow_leaves(np.ones(len(is_good), bool), 3):
            margins[leaf] += 0.15 * gradient[leaf].sum() / (hessian[leaf].sum() + 2)
    model = fit_trees(features, is_good, n_trees=5, depth=3)
    assert model.predict(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_rule_growing_and_pruning_match_exhaustive_search():
    features, is_good = make_low_cardinality_examples(2)
    is_bad = ~is_good
    uncovered = np.ones(len(is_good), bool)
    prune_mask = np.arange(len(is_good)) % 3 == 2

    def foil_gain(condition: np.ndarray) -> float:
        hits = is_bad[grow_mask & condition]
        return (
            hits.sum() * math.log(hits.mean() / is_bad[grow_mask].mean())
            if hits.any()
            else 0
        )

    rules = learn_rules(features, is_good)
    conditions = [
        side for split in enumerate_splits(features) for side in (~split, split)
    ]
    assert len(rules) >= 2
    for rule in rules[:2]:
        prefix_masks, grow_mask = [uncovered], uncovered & ~prune_mask
        while (
            len(prefix_masks) <= 4
            and foil_gain(best_condition := max(conditions, key=foil_gain)) > 0
        ):
            prefix_masks.append(prefix_masks[-1] & best_condition)
            grow_mask = grow_mask & best_condition
        covered = max(
            prefix_masks[1:],
            key=lambda mask: is_bad[mask & prune_mask].sum()
            - is_good[mask & prune_mask].sum(),
        )
        assert (
            np.all(
                [
                    uncovered,
                    *(condition.holds(features) for condition in rule.conditions),
                ],
                axis=0,
            )
            == covered
        ).all()
        assert (rule.support, rule.precision) == (
            covered.sum(),
            pytest.approx(is_bad[covered].mean()),
        )
        uncovered = uncovered & ~covered
