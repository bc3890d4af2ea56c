"""Encode words as integer ids and store bigram counts as sorted arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlake.llm.arrays import (
    sum_runs,
    find,
    hash_strings,
    lengths_to_offsets,
    split_words,
)

# The empty string is the end-of-text token. It also serves as the context of a text's first word.
_END_TOKEN = pa.array([""])
_TAIL_BIT = np.uint64(1 << 63)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return negative hashes of the distinct words, each token's index into them, and token counts per text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = (
        np.concatenate([hash_strings(words.vocabulary), hash_strings(_END_TOKEN)])
        | _TAIL_BIT
    )
    codes = np.insert(
        words.codes, lengths_to_offsets(words.lengths)[1:], len(words.vocabulary)
    )
    return hashes.view(np.int64), codes, words.lengths + 1


class Head(NamedTuple):
    """The most frequent words. A head word's id is its rank; a tail word's id is its negative hash."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        found, indices = find(self.hashes, hashes)
        ids = hashes.copy()
        ids[found] = self.ranks[indices]
        return ids

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context id, its word id, and the token count per text."""
        hashes, codes, lengths = hash_tokens(texts)
        words = self.ids(hashes)[codes]
        return np.roll(words, 1), words, lengths


class PairCounts:
    """Counts of distinct bigrams, sorted by word and then by context."""

    def __init__(
        self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> None:
        self.contexts = contexts
        self.words = words
        self.counts = counts
        self._tail = np.unique(
            np.concatenate((contexts[contexts < 0], words[words < 0]))
        )
        self._keys = self._dense(words) << 32 | self._dense(contexts)

    def _dense(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to dense 31-bit ids, preserving order. Unknown tail words map to 0."""
        dense_ids = ids + len(self._tail) + 1
        tail_positions = np.flatnonzero(ids < 0)
        found, indices = find(self._tail, ids[tail_positions])
        dense_ids[tail_positions] = 0
        dense_ids[tail_positions[found]] = indices + 1
        return dense_ids

    @classmethod
    def summed(
        cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Sum the counts of duplicate bigrams and return the sorted contexts, words and counts."""
        bigrams = cls(contexts, words, counts)
        keys, totals = np.unique(bigrams._keys, return_counts=True)
        is_repeated = counts > 1
        np.add.at(
            totals, find(keys, bigrams._keys[is_repeated])[1], counts[is_repeated] - 1
        )
        ids = np.concatenate(
            (
                [0],
                bigrams._tail,
                np.arange(max(contexts.max(initial=0), words.max(initial=0)) + 1),
            )
        )
        return np.stack((ids[keys & 0xFFFFFFFF], ids[keys >> 32], totals))

    def of_pairs(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        found, indices = find(
            self._keys, self._dense(words) << 32 | self._dense(contexts)
        )
        counts = np.zeros(len(words), np.int64)
        counts[found] = self.counts[indices]
        return counts

    def word_counts(self, head: Head) -> tuple[np.ndarray, np.ndarray]:
        """Return this table's tail word ids, and their unigram counts followed by those of the head words."""
        tail_ids, n_pairs = np.unique(self.words[self.words < 0], return_counts=True)
        return tail_ids, np.concatenate(
            (sum_runs(self.counts[: n_pairs.sum()], n_pairs), head.counts)
        )


def lookup_word_counts(
    words: np.ndarray, tail_ids: np.ndarray, known_counts: np.ndarray
) -> np.ndarray:
    """Look up each word's count in the output of `PairCounts.word_counts`. Unknown tail words get 0."""
    counts = np.zeros(len(words), np.int64)
    tail_positions = np.flatnonzero(words < 0)
    counts[words >= 0] = known_counts[len(tail_ids) + words[words >= 0]]
    found, indices = find(tail_ids, words[tail_positions])
    counts[tail_positions[found]] = known_counts[indices]
    return counts
