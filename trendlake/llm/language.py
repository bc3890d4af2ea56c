"""Language identification from averaged, hashed subword embeddings (Joulin et al., 2016).

Each text is represented by the mean embedding of its words' byte n-grams, and a linear softmax classifier
predicts its language. The model is trained with stochastic gradient descent on passages of varying length.
Confidence is then calibrated by length on held-out passages, so texts can be rejected by error probability.
"""

from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    sum_runs,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    get_bytes_and_lengths,
    reduce_runs,
    split_words,
)
from trendlake.llm.batches import text_function, unique_column_name, sanitize_text
from trendlake.session import materialize

UNDETERMINED = "und"

N_BUCKETS = 1 << 17
DIMENSION = 16
SUBWORD_BYTES = (2, 3, 4)

_PASSAGE_CHARS = (8, 16, 32, 64, 128, 256)
_BATCH_SIZE = 64
_MIN_STEPS = 300
_LEARNING_RATE = 0.5
_LABEL_NOISE_RATES = (0.001, 0.004, 0.015, 0.06, 0.25)

# A text's score is scaled down proportionally if less than this fraction of its subwords were seen in training.
_MIN_KNOWN_SHARE = 0.6


def _subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all byte n-grams and the count per word, using only letters and marks."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    word_bytes, sizes = get_bytes_and_lengths(
        pc.binary_join_element_wise("<", letters, ">", "")
    )
    padded = np.concatenate(
        (word_bytes, np.zeros(max(SUBWORD_BYTES), np.uint8))
    ).astype(np.uint32)
    remaining = np.repeat(lengths_to_offsets(sizes)[1:], sizes) - np.arange(
        len(word_bytes)
    )
    remaining[np.repeat(sizes == len("<>"), sizes)] = 0
    ngrams = np.empty((len(word_bytes), len(SUBWORD_BYTES)), np.uint32)
    ngram = padded[: len(word_bytes)]
    for size in range(2, max(SUBWORD_BYTES) + 1):
        ngram = ngram << np.uint32(8) | padded[size - 1 : size - 1 + len(word_bytes)]
        if size in SUBWORD_BYTES:
            ngrams[:, SUBWORD_BYTES.index(size)] = ngram
    in_bounds = remaining[:, None] >= np.array(SUBWORD_BYTES)
    buckets = (splitmix64(ngrams[in_bounds]) & np.uint64(N_BUCKETS - 1)).astype(
        np.int32
    )
    return buckets, sum_runs(in_bounds.ravel(), sizes * len(SUBWORD_BYTES))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class LanguageModel(NamedTuple):
    """A linear language classifier over hashed subwords.

    `bucket_logits` is the product of the embeddings and the softmax weights, with one row per language.
    Logits are multiplied by `scale * n ** exponent` for a text of n subwords, with n capped at `longest`.
    """

    languages: list[str]
    bucket_logits: np.ndarray
    trained: np.ndarray
    scale: float = 1.0
    exponent: float = 0.0
    longest: int = 1
    min_confidence: float = 0.5

    def mean_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's uncalibrated logits, subword count and fraction of subwords seen in training."""
        words = split_words(texts)
        buckets, ngrams_per_word = _subword_buckets(words.vocabulary)
        counts = sum_runs(ngrams_per_word[words.codes], words.lengths)
        sums = [
            reduce_runs(
                np.add,
                reduce_runs(np.add, row[buckets], ngrams_per_word, np.float64)[
                    words.codes
                ],
                words.lengths,
            )
            for row in (*self.bucket_logits, self.trained)
        ]
        means = np.column_stack(sums) / np.maximum(counts, 1)[:, None]
        return means[:, :-1], counts, means[:, -1]

    def chances(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.scale * np.clip(counts, 1, self.longest) ** self.exponent)[:, None]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted `lang`, its `score` and an `accepted` flag for each text."""
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        logits, counts, known_fraction = self.mean_logits(texts)
        probs = self.chances(logits, counts)
        predictions = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = (
            probs.max(axis=1)
            * np.minimum(known_fraction / _MIN_KNOWN_SHARE, 1)
            * has_letter
        )
        accepted = (predictions != UNDETERMINED) & (scores >= self.min_confidence)
        return pa.StructArray.from_arrays(
            [pa.array(predictions.tolist(), pa.string()), scores, accepted],
            ["lang", "score", "accepted"],
        )


def _sample_training_texts(labelled: DataFrame, max_chars: int) -> pa.Table:
    """Sample distinct texts by hash, splitting the `max_chars` budget equally across languages.

    A text long enough to dominate the sample is split into chunks that are sampled independently.
    """
    max_chunk_chars = max(max_chars // 8, 1)
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chunk_chars}}}+"), 0)
    text = F.explode_outer(
        F.when(F.octet_length("text") > max_chunk_chars, chunks).otherwise(
            F.array("text")
        )
    )
    chunked = labelled.withColumn("text", text).withColumns(
        {
            "size": F.length("text"),
            "draw": F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53,
        }
    )
    chunked = chunked.filter(F.col("size") > 0)
    totals = materialize(
        chunked.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("first")
        )
    )
    n_languages = totals.count()
    if n_languages * N_BUCKETS * 4 > 256 << 20:
        raise ValueError(
            f"A model of {n_languages} languages would be too large to broadcast"
        )
    chars_per_language = max_chars // max(n_languages, 1)
    candidates = chunked.join(F.broadcast(totals), "lang").filter(
        F.col("draw") <= F.col("first") + 2 * chars_per_language / F.col("total")
    )
    preceding_chars = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("size")
    ranked = (
        candidates.select("lang", "draw", "size", "text")
        .distinct()
        .withColumn("before", preceding_chars)
    )
    return (
        ranked.filter(F.col("before") < chars_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )


def _split_passages(
    texts: list[str], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into random-length passages, at spaces where possible, with each one's source text index."""
    passages, counts = [], []
    for text in texts:
        offsets = np.cumsum(
            rng.choice(_PASSAGE_CHARS, len(text) // min(_PASSAGE_CHARS) + 1)
        )
        offsets = [
            max(text.find(" ", pos, pos + 32), pos)
            for pos in offsets[offsets < len(text)].tolist()
        ]
        passages += [
            text[start:end] for start, end in pairwise([0, *sorted(offsets), len(text)])
        ]
        counts.append(len(offsets) + 1)
    return pa.array(passages, pa.string()), lengths_to_run_ids(counts)


def _fit_sgd(
    passages: pa.Array,
    labels: np.ndarray,
    n_classes: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax weights with mini-batch SGD. Return their product and a mask of seen buckets."""
    words = split_words(passages)
    buckets, ngrams_per_word = _subword_buckets(words.vocabulary)
    word_starts = lengths_to_offsets(ngrams_per_word)
    passage_starts = lengths_to_offsets(words.lengths)
    embeddings = rng.uniform(
        -1 / DIMENSION, 1 / DIMENSION, (N_BUCKETS, DIMENSION)
    ).astype(np.float32)
    weights = np.zeros((DIMENSION, n_classes), np.float32)
    trained = np.zeros(N_BUCKETS, bool)
    feature_index = np.zeros(N_BUCKETS, np.intp)
    n_steps = max(epochs * len(labels) // _BATCH_SIZE, _MIN_STEPS)
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, n_steps, endpoint=False, dtype=np.float32
    ):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        codes = words.codes[concat_ranges(passage_starts[batch], words.lengths[batch])]
        ngrams = buckets[concat_ranges(word_starts[codes], ngrams_per_word[codes])]
        counts = sum_runs(ngrams_per_word[codes], words.lengths[batch])
        active = np.flatnonzero(np.bincount(ngrams))
        feature_index[active], trained[active] = np.arange(len(active)), True
        feature_counts = np.bincount(
            lengths_to_run_ids(counts) * len(active) + feature_index[ngrams],
            minlength=_BATCH_SIZE * len(active),
        )
        features = feature_counts.reshape(_BATCH_SIZE, -1).astype(
            np.float32
        ) / np.maximum(counts, 1)[:, None].astype(np.float32)
        hidden = features @ embeddings[active]
        errors = -_softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch]] += 1
        embeddings[active] += learning_rate * (features.T @ (errors @ weights.T))
        weights += learning_rate / _BATCH_SIZE**0.5 * (hidden.T @ errors)
    # Zero out unseen buckets so that they do not favor any language.
    return np.ascontiguousarray((embeddings @ weights * trained[:, None]).T), trained


def _calibrate(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature and its length exponent to maximize the likelihood of the labels.

    Passages inherit their document's label, but documents can quote other languages. The label noise
    rate is therefore also fitted, so that a few mislabelled passages do not determine the temperature.
    """
    logits, counts, _ = model.mean_logits(passages)
    logits, labels, counts = logits[counts > 0], labels[counts > 0], counts[counts > 0]
    if not len(labels):
        return model

    def loss(candidate: LanguageModel) -> float:
        label_probs = candidate.chances(logits, counts)[np.arange(len(labels)), labels]
        return min(
            -np.log((1 - noise) * label_probs + noise / logits.shape[1]).mean()
            for noise in _LABEL_NOISE_RATES
        )

    grid = product((2.0 ** np.arange(-7, 3, 0.5)).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    return min(
        (
            model._replace(scale=a, exponent=b, longest=int(counts.max()))
            for a, b in grid
        ),
        key=loss,
    )


def train_language_model(
    docs: DataFrame,
    *,
    max_sample_chars: int = 2_400_000,
    min_confidence: float = 0.5,
    epochs: int = 3,
    seed: int = 1,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a classifier on a sample of the texts with a non-null language. Texts may be of any length.

    Each language gets an equal share of `max_sample_chars` and may exceed its share by at most an eighth
    of `max_sample_chars`. Every fifth text is held out for calibration. The model accepts a text whose
    calibrated score is at least `min_confidence`. With no labelled text, it always predicts 'und'.
    """
    labelled = docs.select(
        column(lang_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    sample = _sample_training_texts(labelled.dropna(), max_sample_chars)
    if not sample.num_rows:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((1, N_BUCKETS), np.float32),
            np.zeros(N_BUCKETS, bool),
        )
    languages, lang_offsets, labels = np.unique(
        sample["lang"].to_pylist(), return_index=True, return_inverse=True
    )
    rng = np.random.default_rng(seed)
    passages, text_ids = _split_passages(sample["text"].to_pylist(), rng)
    is_holdout = (text_ids - lang_offsets[labels[text_ids]]) % 5 == 4
    labels = labels[text_ids]
    fitted = _fit_sgd(
        passages.filter(~is_holdout), labels[~is_holdout], len(languages), epochs, rng
    )
    model = LanguageModel(languages.tolist(), *fitted, min_confidence=min_confidence)
    return _calibrate(model, passages.filter(is_holdout), labels[is_holdout])


def detect_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> Column:
    """Return a struct column with each row's most likely `lang`, its `score` and an `accepted` flag.

    The prediction uses the full text and nothing else. A text that is null or has no letters is labelled
    'und', scores 0 and is not accepted. Ties are broken by language name. Duplicate rows get the same
    result, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.identify(texts)

    return_type = "struct<lang string, score double, accepted boolean>"
    return text_function(docs.sparkSession, identify_language, return_type)(
        sanitize_text(text_column)
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose language prediction is accepted, with all columns unchanged."""
    temp_column = unique_column_name(docs, "identified")
    return (
        docs.withColumn(temp_column, detect_language(docs, model, text_column))
        .filter(F.col(temp_column)["accepted"])
        .drop(temp_column)
    )
