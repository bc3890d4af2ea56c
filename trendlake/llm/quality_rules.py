"""Interpretable quality rules, learned from labels as a decision list.

Rules are learned by sequential covering, as in Cohen's "Fast Effective Rule Induction" (1995). Each rule
is grown one condition at a time on two thirds of the remaining examples and pruned on the other third.
The examples it covers are then removed. The list compiles to a single Spark `when` chain.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.batches import unique_column_name
from trendlake.llm.statistics import FEATURES, bin_features, feature, text_counts

# Base filter applied before the learned rules: minimum word count and maximum share of words in repeats.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_N_BINS = 128
_MIN_SUPPORT = 4
_FEATURE_NAMES = list(FEATURES)


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (
            features[:, _FEATURE_NAMES.index(self.feature)] > self.threshold
        ) == self.above

    def as_column(self, counts: Column) -> Column:
        value = feature(counts, self.feature)
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """Rejects documents that match all conditions. `support` is the number of training examples covered."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _coverage_mask(conditions: Sequence[Condition], features: np.ndarray) -> np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in conditions))


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL information gain for bad examples, or None if none is positive."""
    best_condition, best_gain = None, 0.0
    thresholds, bins = bin_features(features, _N_BINS)
    for name, cuts, bin_indices in zip(_FEATURE_NAMES, thresholds, bins.T):
        n_below = np.cumsum(np.bincount(bin_indices, minlength=len(cuts) + 1))[:-1]
        n_bad_below = np.cumsum(np.bincount(bin_indices, is_bad, len(cuts) + 1))[:-1]
        for above, n_bad, n_covered in (
            (False, n_bad_below, n_below),
            (True, is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        ):
            gains = n_bad * np.log(np.maximum(n_bad, 0.5) / n_covered / is_bad.mean())
            if len(gains) and gains.max() > best_gain:
                best_condition = Condition(name, above, float(cuts[gains.argmax()]))
                best_gain = gains.max()
    return best_condition


def _grow_rule(
    features: np.ndarray, is_bad: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and is_bad.any() and not is_bad.all():
        condition = _find_best_condition(features, is_bad)
        if condition is None:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return conditions


def _prune_rule(
    conditions: list[Condition], features: np.ndarray, is_bad: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of `conditions` that maximises true minus false positives on the pruning set."""

    def score_prefix(length: int) -> int:
        covered_labels = is_bad[_coverage_mask(conditions[:length], features)]
        return int(covered_labels.sum()) - int((~covered_labels).sum())

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]


def learn_rules(
    features: np.ndarray,
    is_good: np.ndarray,
    *,
    min_precision: float = 0.75,
    min_share: float = 0.001,
    max_rules: int = 24,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn ordered rules that reject bad documents from the output of `sample_labelled_examples`.

    The base filter is applied first, so only examples that pass it are used for training. Training stops at
    the first rule that covers less than `min_share` of them, has a precision below `min_precision`, or has
    more false than true positives on the pruning set. A single-class training set yields no rules.
    """
    n_words, repeat_share = (
        features[:, _FEATURE_NAMES.index(name)]
        for name in ("n_words", "repeat_word_share")
    )
    passes_base_filter = (n_words >= MIN_WORDS) & (
        repeat_share <= MAX_REPEAT_PERCENT / 100
    )
    rules, features, is_bad = (
        [],
        features[passes_base_filter],
        ~is_good[passes_base_filter],
    )
    prune_mask = np.arange(len(is_bad)) % 3 == 2
    min_support = max(min_share * len(is_bad), _MIN_SUPPORT)
    while len(rules) < max_rules and (
        unpruned := _grow_rule(
            features[~prune_mask], is_bad[~prune_mask], max_conditions
        )
    ):
        conditions = _prune_rule(unpruned, features[prune_mask], is_bad[prune_mask])
        covered = _coverage_mask(conditions, features)
        rule = Rule(
            tuple(conditions), int(covered.sum()), float(is_bad[covered].mean())
        )
        prune_labels = is_bad[covered & prune_mask]
        if (
            rule.support < min_support
            or rule.precision < min_precision
            or 2 * prune_labels.sum() < len(prune_labels)
        ):
            break
        rules.append(rule)
        features, is_bad, prune_mask = (
            features[~covered],
            is_bad[~covered],
            prune_mask[~covered],
        )
    return rules


def first_matching_rule(rules: Sequence[Rule], counts: Column) -> Column:
    """Return a column with the text of the first rule that matches `counts`, or null if none does."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            reduce(and_, (cond.as_column(counts) for cond in rule.conditions)),
            str(rule),
        )
    return case_expr


def fails_base_filter(counts: Column) -> Column:
    """Return whether a document is too short or too repetitive, regardless of the learned rules."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_rules(rules: Sequence[Rule], counts: Column) -> Column:
    return ~fails_base_filter(counts) & first_matching_rule(rules, counts).isNull()


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, the text counts, `base_failed`, `kept` and the rejecting `rule` for each input row.

    Null or empty text has no words and so fails the base filter. A value equal to a threshold does not
    count as above it. Ids may be null or duplicated, other columns are ignored, and empty input returns
    an empty DataFrame. Texts are never truncated.
    """
    counts = F.col("counts")
    counts_df = docs.select(
        column(id_column).alias("doc_id"),
        text_counts(docs, text_column).alias("counts"),
    )
    return counts_df.select(
        "doc_id",
        "counts.*",
        fails_base_filter(counts).alias("base_failed"),
        _passes_rules(rules, counts).alias("kept"),
        first_matching_rule(rules, counts).alias("rule"),
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with all their original columns."""
    temp_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(temp_col, text_counts(docs, text_column))
        .filter(_passes_rules(rules, F.col(temp_col)))
        .drop(temp_col)
    )
