"""Tests for document statistics, quality rules, the quality classifier and language identification."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpus import make_edge_case_rows, prose, tokenize_words
from trendlake.llm.language import (
    detect_language,
    filter_by_language,
    train_language_model,
)
from trendlake.llm.quality_classifier import fit_trees, quality_score
from trendlake.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    filter_by_rules,
    learn_rules,
)
from trendlake.llm.statistics import FEATURES, count_texts, sample_labelled_examples

LABELS_SCHEMA = "doc_id long, quality int"
LANGUAGES_SCHEMA = "text string, lang string"
FEATURE_NAMES = list(FEATURES)


def reference_counts(text):
    words = tokenize_words(text, lower=False)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for i in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
    }


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.text("a é#\n\r ") | st.text("a b\n", min_size=20) | st.text(),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    for text, counts in zip(
        texts, count_texts(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert reference_counts(text).items() <= counts.items()


def make_noisy_examples(seed):
    """Return features, noisy labels (3% flipped) and true labels.

    An example is bad if one feature is high or two others are both low.
    """
    rng = np.random.default_rng(seed)
    features = rng.random((4_000, len(FEATURE_NAMES)))
    features[:, FEATURE_NAMES.index("n_words")] += 100
    features[:, FEATURE_NAMES.index("repeat_word_share")] /= 2
    is_bad = (features[:, 2] > 0.85) | ((features[:, 1] < 0.3) & (features[:, 5] < 0.4))
    return features, ~is_bad ^ (rng.random(len(is_bad)) < 0.03), ~is_bad


def test_rules_recover_conjunctions_despite_noise():
    rules = learn_rules(*make_noisy_examples(1)[:2])
    assert {
        frozenset((c.feature, c.above) for c in rule.conditions) for rule in rules[:2]
    } == {
        frozenset({(FEATURE_NAMES[2], True)}),
        frozenset({(FEATURE_NAMES[1], False), (FEATURE_NAMES[5], False)}),
    }
    features, _, is_good = make_noisy_examples(2)
    is_rejected = np.any(
        [
            np.all([c.holds(features) for c in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (is_rejected != is_good).mean() > 0.98


def test_no_rules_learned_from_examples_failing_base_filter():
    features, is_good, _ = make_noisy_examples(1)
    features[~is_good, FEATURE_NAMES.index("n_words")] = 10
    assert learn_rules(features, is_good) == []


def test_trees_predict_held_out_examples_and_match_reference_traversal():
    model, (features, _, is_good) = fit_trees(
        *make_noisy_examples(1)[:2]
    ), make_noisy_examples(2)
    scores = model.predict(features)
    assert ((scores >= 0.5) == is_good).mean() > 0.98
    for example, score in zip(features[:20], scores):
        margin = model.prior
        for split_features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(split_features):
                node = 2 * node + 1 + (example[split_features[node]] > thresholds[node])
            margin += leaves[node - len(split_features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_first_matching_rule_applies_and_above_threshold_is_exclusive(
    documents, some_prose
):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),), 9, 1.0),
        Rule((Condition("n_words", True, 60),), 9, 1.0),
    ]
    texts = [
        some_prose(60),
        some_prose(61),
        some_prose(61) + "#" * 40,
        some_prose(49),
        "a b c " * 20,
    ]
    actual = (
        apply_rules(documents(texts), rules)
        .orderBy("doc_id")
        .select("kept", "base_failed", "rule")
        .collect()
    )
    assert actual == [
        (True, False, None),
        (False, False, "n_words > 60"),
        (False, False, "symbols_per_word > 0.5"),
        (False, True, None),
        (False, True, None),
    ]


def test_sampling_is_bounded_and_ignores_partitioning_and_invalid_labels(
    spark, documents, some_prose
):
    rows = [(doc_id, some_prose(10 + doc_id)) for doc_id in range(30)]
    labels_df = spark.createDataFrame(
        [*((i, i % 2) for i in range(30)), (0, 0), (1, None), (None, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    assert len(sample_labelled_examples(documents(rows + rows), labels_df)[1]) == 30
    sample, repartitioned_sample = (
        sample_labelled_examples(documents(rows, n), labels_df, max_examples=9)[0]
        for n in (1, 4)
    )
    assert len(sample) == 9 and (sample == repartitioned_sample).all()


def test_without_labels_only_base_filter_applies_and_scores_are_neutral(
    spark, odd_documents, documents
):
    examples = sample_labelled_examples(
        odd_documents, spark.createDataFrame([], LABELS_SCHEMA)
    )
    rules = learn_rules(*examples)
    model = fit_trees(*examples)
    results = collect_rows(apply_rules(odd_documents, rules))
    assert rules == [] and all(row["kept"] != row["base_failed"] for row in results)
    assert Counter(row["n_repeat_words"] for row in results) == Counter(
        reference_counts(t)["n_repeat_words"] for _, t in make_edge_case_rows()
    )
    filtered_df = filter_by_rules(odd_documents, rules)
    assert (
        filtered_df.columns == odd_documents.columns
        and filtered_df.count() == sum(row["kept"] for row in results) == 5
    )
    assert odd_documents.select(quality_score(odd_documents, model)).collect() == [
        (0.5,)
    ] * len(make_edge_case_rows())
    empty_df = documents([])
    assert (
        collect_rows(apply_rules(empty_df, rules))
        == collect_rows(empty_df.select(quality_score(empty_df, model)))
        == []
    )


@pytest.fixture(scope="module")
def language_model(spark):
    """Train a model on three highly imbalanced languages, with one text duplicated many times."""
    rng = random.Random(5)
    rows = [
        (prose(rng, 80, lang), lang)
        for lang, n_texts in (("en", 900), ("de", 60), ("es", 12))
        for _ in range(n_texts)
    ]
    rows += rows[:1] * 500 + [(None, "en"), ("text", None), ("", "fr")]
    return train_language_model(
        spark.createDataFrame(rows, LANGUAGES_SCHEMA), max_sample_chars=60_000
    )


def test_identifies_unseen_texts_using_full_text(language_model, some_prose):
    assert language_model.languages == ["de", "en", "es"]
    for lang in language_model.languages:
        texts = [some_prose(12, lang) for _ in range(100)] + [
            f"{some_prose(300, 'de')} {some_prose(3_000, lang)}".upper()
        ]
        assert {
            (row["lang"], row["accepted"])
            for row in language_model.identify(pa.array(texts)).to_pylist()
        } == {(lang, True)}


def test_mixed_language_training_data_keeps_confidence_high_on_clean_texts(
    spark, some_prose
):
    rows = [
        (
            f"{some_prose(70, lang)} {some_prose(40 * (index % 3 == 0), quoted_lang)}",
            lang,
        )
        for lang, quoted_lang in (("en", "de"), ("de", "es"), ("es", "en"))
        for index in range(80)
    ]
    model = train_language_model(spark.createDataFrame(rows, LANGUAGES_SCHEMA))
    for lang in model.languages:
        predictions = model.identify(
            pa.array([some_prose(60, lang) for _ in range(50)])
        ).to_pylist()
        assert all(
            row["lang"] == lang and row["accepted"] and row["score"] > 0.8
            for row in predictions
        )


def test_text_in_unseen_script_is_labelled_but_rejected(language_model):
    for row in language_model.identify(
        pa.array(["日本語 のテキスト", "Привет мир"])
    ).to_pylist():
        assert (
            row["lang"] in language_model.languages
            and row["score"] < 0.5
            and not row["accepted"]
        )


def test_only_texts_without_letters_are_undetermined(language_model, odd_documents):
    for text, prediction in odd_documents.select(
        "text", detect_language(odd_documents, language_model)
    ).collect():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction.lang != "und"
        ) == has_letter and 0 <= prediction.score <= has_letter
    filtered_df = filter_by_language(odd_documents, language_model)
    assert (
        filtered_df.columns == odd_documents.columns
        and filtered_df.filter(F.col("doc_id") == 20).count() == 3
    )


def test_model_trained_without_labels_rejects_all_documents(spark, odd_documents):
    model = train_language_model(
        spark.createDataFrame([("text", None)], LANGUAGES_SCHEMA)
    )
    assert filter_by_language(odd_documents, model).isEmpty()
