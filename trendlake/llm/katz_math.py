"""NumPy implementation of the Katz (1987) backoff formulas.

    P(w | v) = c*(v w) / total(v)    if the bigram was seen
             = alpha(v) * P(w)       otherwise
    P(w)     = c*(w) / total         if the word was seen
             = the leftover mass     otherwise

c* is the Good-Turing discounted count. The backoff weight alpha(v) redistributes the mass discounted in
context v to the words never seen after it, so that every distribution sums to exactly 1.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def good_turing_discounts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the amount to subtract from each count up to MAX_DISCOUNTED_COUNT + 1.

    The discount is 0 wherever the Good-Turing estimate is unreliable.
    """
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0
    return discounts


def lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the discount for each count."""
    return discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def reserve_unseen_mass(
    totals: np.ndarray, discount_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount where nothing was discounted, so unseen words have nonzero probability."""
    return totals + (discount_sums == 0), discount_sums + (discount_sums == 0)


class Unigrams(NamedTuple):
    """The unigram backoff distribution. All out-of-vocabulary words map to a single unknown word."""

    n_tokens: int
    n_words: int
    freed: np.ndarray
    total: float
    unknown: float

    @classmethod
    def from_histogram(cls, count_of_counts: Mapping[int, int]) -> "Unigrams":
        counts, n_words = (
            np.array(sorted(count_of_counts.items()), np.int64).reshape(-1, 2).T
        )
        discounts = good_turing_discounts(count_of_counts)
        n_tokens = int(counts @ n_words)
        total, unknown = reserve_unseen_mass(
            np.float64(n_tokens), lookup_discounts(counts, discounts) @ n_words
        )
        return cls(
            n_tokens, int(n_words.sum()), discounts, float(total), float(unknown)
        )

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """Return P(w) for words with the given counts."""
        return (
            np.where(
                counts > 0, counts - lookup_discounts(counts, self.freed), self.unknown
            )
            / self.total
        )

    def add_half_logs(self, counts: np.ndarray) -> np.ndarray:
        """Return log10 probabilities under add-one-half smoothing, used as a baseline for the model."""
        return np.log10((counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))


def log_totals_and_alphas(
    totals: np.ndarray, discount_sums: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log10 of total(v) and alpha(v). `lower_order_mass` sums P(w) over the words seen after v."""
    totals, discount_sums = reserve_unseen_mass(totals, discount_sums)
    return np.log10(totals), np.log10(discount_sums / totals / (1 - lower_order_mass))
