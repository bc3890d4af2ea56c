"""Document-level statistics used to train the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    EncodedWords,
    sum_runs,
    find,
    splitmix64,
    lengths_to_run_ids,
    get_bytes_and_lengths,
    reduce_runs,
    split_words,
)
from trendlake.llm.batches import text_function, sanitize_text
from trendlake.session import broadcast_if_small, materialize

# Character classes to count, keyed by output field name.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_shouts": b"!?",
    "n_stops": b".,;:",
}

COUNTS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_short_words",
    "n_distinct_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Model features as (numerator, denominator) counts. A denominator of None means a raw count.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("top_word_count", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_SHORT_WORD_CHARS = 3
_REPEAT_WINDOW = 3


def _character_counts(words: EncodedWords) -> dict[str, np.ndarray]:
    vocab_bytes, byte_lengths = get_bytes_and_lengths(words.vocabulary)
    per_word = {"word_chars": pc.utf8_length(words.vocabulary).to_numpy()}
    per_word["n_short_words"] = per_word["word_chars"] <= _SHORT_WORD_CHARS
    for name, characters in _COUNTED_CHARACTERS.items():
        is_counted = np.isin(np.arange(256), list(characters))
        per_word[name] = reduce_runs(
            np.add, is_counted[vocab_bytes], byte_lengths, np.int32
        )
    return {
        name: sum_runs(values[words.codes], words.lengths)
        for name, values in per_word.items()
    }


def _frequency_stats(
    text_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the highest code frequency for each text."""
    pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    n_distinct = np.bincount(pairs >> 32, minlength=n_texts)
    return n_distinct, reduce_runs(np.maximum, counts, n_distinct)


def _count_repeated_words(words: EncodedWords, text_ids: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = splitmix64(text_ids[starts] + 1)
    for shift in range(_REPEAT_WINDOW):
        ngram_hashes = splitmix64(
            ngram_hashes + words.codes[starts + shift].astype(np.uint64)
        )
    sorted_hashes = np.sort(ngram_hashes)
    repeat_starts = starts[
        find(
            np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
            ngram_hashes,
        )[0]
    ]
    is_covered = np.zeros(len(text_ids), bool)
    for shift in range(_REPEAT_WINDOW):
        is_covered[repeat_starts + shift] = True
    return sum_runs(is_covered, words.lengths)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = lengths_to_run_ids(pc.list_value_length(line_lists).to_numpy())[has_word]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct, _ = _frequency_stats(
        text_ids, lines.dictionary_encode().indices.to_numpy()[has_word], len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the COUNTS for each text, splitting words on ASCII whitespace and ignoring blank lines."""
    words = split_words(texts)
    text_ids = lengths_to_run_ids(words.lengths)
    counts = {
        "n_words": words.lengths,
        **_character_counts(words),
        **_line_counts(texts.fill_null("")),
    }
    counts["n_distinct_words"], counts["top_word_count"] = _frequency_stats(
        text_ids, words.codes, len(texts)
    )
    counts["n_repeat_words"] = _count_repeated_words(words, text_ids)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNTS], COUNTS
    )


def text_counts(docs: DataFrame, text_column: str = "text") -> Column:
    """Return a struct column of the COUNTS for each row of `docs`; all are 0 for null or empty text."""
    fields_ddl = ", ".join(f"{name} long" for name in COUNTS)
    return text_function(docs.sparkSession, count_texts, f"struct<{fields_ddl}>")(
        sanitize_text(text_column)
    )


def feature(counts: Column, name: str) -> Column:
    """Return the named entry of FEATURES as a column. A ratio with a zero denominator is 0."""
    numerator, denominator = FEATURES[name]
    return (
        counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        if denominator
        else counts[numerator].cast("double")
    )


def feature_matrix(counts: pa.StructArray) -> np.ndarray:
    """Compute all FEATURES as a NumPy matrix with one row per text."""
    fields = {name: counts.field(name).to_numpy().astype(np.float64) for name in COUNTS}
    divisors = {None: 1.0} | {
        name: np.maximum(values, 1) for name, values in fields.items()
    }
    return np.column_stack(
        [
            fields[numerator] / divisors[denominator]
            for numerator, denominator in FEATURES.values()
        ]
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `max_examples` documents and return their features and labels (True for label 1).

    Sampling uses a hash of the id, so it is independent of partitioning and row order. Null labels
    and labels with no matching document are dropped, and rows are deduplicated. A document with
    conflicting labels yields one example per label.
    """
    doc_id = column(id_column)
    valid_labels = (
        labels.select(doc_id.alias("id"), (column(label_column) == 1).alias("good"))
        .dropna()
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select(doc_id.alias("id")), "id", "semi")
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("id"), "good").limit(max_examples)
    )
    texts = docs.select(doc_id.alias("id"), column(text_column).alias("text")).join(
        broadcast_if_small(sampled_labels), "id"
    )
    examples = texts.select("id", "good", text_counts(texts).alias("counts")).distinct()
    table = (
        examples.orderBy(F.xxhash64("id"), "good", "counts")
        .limit(max_examples)
        .toArrow()
    )
    return feature_matrix(table["counts"].combine_chunks()), table[
        "good"
    ].to_numpy().astype(bool)


def candidate_thresholds(values: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` split points between values, at the widest gaps and evenly spaced quantiles."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    gap_indices = np.arange(len(distinct) - 1)
    if len(gap_indices) > limit:
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: limit // 4]
        quantiles = sorted_values[
            np.linspace(0, len(sorted_values) - 1, limit - len(widest_gaps)).astype(int)
        ]
        gap_indices = np.union1d(
            widest_gaps,
            np.minimum(np.searchsorted(distinct, quantiles), gap_indices[-1]),
        )
    return (distinct[gap_indices] + distinct[gap_indices + 1]) / 2


def bin_features(
    features: np.ndarray, n_bins: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each feature's thresholds and each value's bin index (the number of thresholds it exceeds)."""
    thresholds = [candidate_thresholds(values, n_bins - 1) for values in features.T]
    return thresholds, np.column_stack(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
