"""SentencePiece subword sampling (Kudo, 2018) and lossless decoding.

Each segmentation of a text is a path through a lattice. Forward filtering sums the weights of the
paths that reach each byte; backward sampling then draws a path with its exact probability. No piece
extends from a word into the following space, so the lattice factorises by word. The forward pass
runs once per distinct word in a batch, and sampling runs once per occurrence.

Random values are hashes of the seed, the row key and the byte position in the text, so a row gets
the same ids regardless of partitioning, batching or task retries.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendlake.functions.columns import column
from trendlake.llm.arrays import (
    sum_runs,
    split_bytes_at_offsets,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_lengths,
)
from trendlake.llm.batches import get_ddl_type, map_batches, rebatch_by_text_bytes
from trendlake.session import ship_library

# Limit the batch size: the lattice needs on the order of 100 bytes of memory per byte of distinct words.
_SLICE_BYTES = 2 << 20

# Processing is vectorised across words, with one iteration per byte of the longest. Words over this limit
# are split wherever no piece can span the boundary; parts that still exceed it are processed individually.
LONG_WORD_BYTES = 256
_STRETCH_BYTES = 1 << 16

_SPACE = ord(" ")
_NO_PIECE = -1


class Lattice(NamedTuple):
    """Segmentation lattice in CSR layout: edges `first[byte]` to `first[byte + 1]` end at `byte`.

    `cumulative` holds the cumulative edge probabilities, conditional on a piece ending at that byte.
    `is_reached` marks the bytes at which a piece can end.
    """

    first: np.ndarray
    pieces: np.ndarray
    cumulative: np.ndarray
    is_reached: np.ndarray


def _piece_log_probs(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores as they are, or BPE ranks converted with Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def _word_start_mask(
    content: np.ndarray, text_starts: np.ndarray, valid_byte_pairs: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts. A word includes its leading spaces, and no piece spans two words."""
    is_start = content == _SPACE
    is_start[1:] &= content[:-1] != _SPACE
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(content))
    interior = concat_ranges(
        starts[lengths > LONG_WORD_BYTES] + 1, lengths[lengths > LONG_WORD_BYTES] - 1
    )
    is_start[interior] = ~valid_byte_pairs[content[interior - 1], content[interior]]
    return is_start


def _forward_log_sums(
    first: list[int], spans: list[int], weights: list[float], prev_log_sums: list[float]
) -> list:
    """Compute forward log sums for a word's next chunk. `prev_log_sums` must cover the longest piece."""
    log_sums = list(prev_log_sums)
    for start, end in pairwise(first):
        path_scores = [
            weights[edge] + log_sums[-spans[edge]] for edge in range(start, end)
        ]
        log_sum = max(path_scores, default=-math.inf)
        if len(path_scores) > 1 and log_sum > -math.inf:
            log_sum += math.log(
                sum([math.exp(score - log_sum) for score in path_scores])
            )
        log_sums.append(log_sum)
    return log_sums[len(prev_log_sums) :]


def _sample_lattice_edges(
    lattice: Lattice, end_positions: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample a piece id for each lattice position, conditional on a piece ending there."""
    uniforms = (splitmix64(seeds) >> np.uint64(11)) / 2**53
    edges = lattice.first[end_positions]
    active = np.flatnonzero(uniforms >= lattice.cumulative[edges])
    while len(active):
        edges[active] += 1
        active = active[uniforms[active] >= lattice.cumulative[edges[active]]]
    return lattice.pieces[edges]


class PieceModel:
    """A SentencePiece model with byte fallback. Text is not normalised, so encoding is lossless."""

    def __init__(self, definition: bytes) -> None:
        model = SentencePieceProcessor(model_proto=definition)
        ids = range(model.get_piece_size())
        piece_texts = {
            piece: model.id_to_piece(piece).replace("▁", " ")
            for piece in ids
            if not (
                model.is_byte(piece)
                or model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            )
        }
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self._byte_pieces.tolist())):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss"
            )
        if any(" " in text.lstrip(" ") for text in piece_texts.values()):
            raise ValueError("The model has pieces that reach across words")
        encoded = {piece: text.encode() for piece, text in piece_texts.items()}
        self._build_trie(encoded)
        self._may_adjoin = np.zeros((256, 256), bool)
        for pair in {pair for text in encoded.values() for pair in pairwise(text)}:
            self._may_adjoin[pair] = True
        encoded |= {
            piece: bytes([byte])
            for byte, piece in enumerate(self._byte_pieces.tolist())
        }
        self.spellings = pa.array([encoded.get(piece, b"") for piece in ids])
        self.sizes = pc.binary_length(self.spellings).to_numpy()
        self._is_character = np.array(
            [len(piece_texts.get(piece, "")) == 1 for piece in ids]
        )
        log_probs = _piece_log_probs(
            np.array([model.get_score(piece) for piece in piece_texts])
        )
        self.log_chances = np.full(len(ids), log_probs.min())
        self.log_chances[list(piece_texts)] = log_probs

    def _build_trie(self, encoded: dict[int, bytes]) -> None:
        """Build a byte trie of the pieces. State 0 is the root; a transition to 0 means no match."""
        prefixes = sorted(
            {
                text[:length]
                for text in encoded.values()
                for length in range(len(text) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._successors = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            self._successors[states[prefix[:-1]], prefix[-1]] = states[prefix]
        self._piece_of_state = np.full(len(states), _NO_PIECE, np.int32)
        self._piece_of_state[[states[text] for text in encoded.values()]] = list(
            encoded
        )

    def _edges(
        self, content: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return all edges as (end positions, piece ids) groups, with unique end positions per group."""
        is_word_end = np.zeros(len(content), bool)
        is_word_end[lengths_to_offsets(lengths)[1:] - 1] = True
        edges = []
        needs_fallback = np.ones(len(content), bool)
        positions = np.arange(len(content), dtype=np.int32)
        states = np.zeros(len(content), np.intp)
        while len(positions):
            states = self._successors[states, content[positions]]
            pieces = self._piece_of_state[states]
            end_positions = positions[pieces != _NO_PIECE]
            pieces = pieces[pieces != _NO_PIECE]
            needs_fallback[end_positions[self._is_character[pieces]] - len(edges)] = (
                False
            )
            edges.append((end_positions, pieces))
            active = (states > 0) & ~is_word_end[positions]
            positions = positions[active] + 1
            states = states[active]
        # Continuation bytes of in-vocabulary characters also get fallback edges, but those are unreachable.
        return [
            *edges[::-1],
            (
                np.flatnonzero(needs_fallback),
                self._byte_pieces[content[needs_fallback]],
            ),
        ]

    def filter_forward(self, words: pa.Array, alpha: float) -> Lattice:
        """Build the lattice for non-empty words, weighting each piece by its probability raised to `alpha`."""
        content, lengths = get_bytes_and_lengths(words)
        edges = self._edges(content, lengths)
        in_degrees = np.bincount(
            np.concatenate([ends for ends, _ in edges]), minlength=len(content)
        )
        edge_offsets = lengths_to_offsets(in_degrees)
        pieces = np.empty(edge_offsets[-1], np.int32)
        next_slot = edge_offsets[:-1].copy()
        for ends, piece_ids in edges:
            pieces[next_slot[ends]] = piece_ids
            next_slot[ends] += 1

        weights = alpha * self.log_chances
        log_sums = np.zeros(len(content))
        cumulative = np.empty(len(pieces))

        def compute_edge_probs(ends: np.ndarray, depths: np.ndarray) -> None:
            """Update log sums and edge probabilities at `ends`, whose offsets within their words are `depths`."""
            counts = in_degrees[ends]
            edge_ids = concat_ranges(edge_offsets[ends], counts)
            offsets = lengths_to_offsets(counts)[:-1]
            spans = self.sizes[pieces[edge_ids]]
            prefix_scores = np.where(
                spans > np.repeat(depths, counts),
                0,
                log_sums[np.repeat(ends, counts) - spans],
            )
            path_scores = weights[pieces[edge_ids]] + prefix_scores
            log_sums[ends] = _normalise(path_scores, offsets, counts)
            cumulative[edge_ids] = path_scores

        starts = lengths_to_offsets(lengths)[:-1]
        is_long = lengths > LONG_WORD_BYTES
        for start, length in zip(starts[is_long], lengths[is_long]):
            chunk_sums = [0.0]
            for depths in np.array_split(
                np.arange(length), -(-length // _STRETCH_BYTES)
            ):
                offsets = edge_offsets[start + depths[0] : start + depths[-1] + 2]
                chunk_pieces = pieces[offsets[0] : offsets[-1]]
                edges = (
                    offsets - offsets[0],
                    self.sizes[chunk_pieces],
                    weights[chunk_pieces],
                )
                log_sums[start + depths] = chunk_sums = _forward_log_sums(
                    *(arr.tolist() for arr in edges), chunk_sums
                )
                compute_edge_probs(start + depths, depths)
        starts = starts[~is_long]
        lengths = lengths[~is_long]
        for depth in range(lengths.max(initial=0)):
            starts = starts[lengths > depth]
            lengths = lengths[lengths > depth]
            compute_edge_probs(starts + depth, np.full(len(starts), depth))
        return Lattice(edge_offsets, pieces, cumulative, log_sums > -np.inf)

    def sample(self, texts: pa.Array, keys: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text. As in SentencePiece, a space is prepended to non-empty texts."""
        filled = texts.cast(pa.string()).fill_null("")
        content, lengths = get_bytes_and_lengths(
            pc.if_else(
                pc.equal(filled, ""), "", pc.binary_join_element_wise(" ", filled, "")
            )
        )
        text_starts = lengths_to_offsets(lengths)
        is_word_start = _word_start_mask(
            content, text_starts[:-1][lengths > 0], self._may_adjoin
        )
        word_offsets = np.append(np.flatnonzero(is_word_start), len(content))
        words = split_bytes_at_offsets(content, word_offsets).dictionary_encode()
        lattice = self.filter_forward(words.dictionary, alpha)

        # Sample each occurrence backwards from its last byte; `shifts` maps text positions to lattice positions.
        positions, remaining = word_offsets[1:] - 1, np.diff(word_offsets)
        shifts = (
            lengths_to_offsets(pc.binary_length(words.dictionary).to_numpy())[
                words.indices.to_numpy()
            ]
            - word_offsets[:-1]
        )
        salts = np.repeat(
            splitmix64(keys) - text_starts[:-1].astype(np.uint64),
            sum_runs(is_word_start, lengths),
        )
        selected = np.full(len(content), _NO_PIECE, np.int32)
        # For long words, sample a piece at every reachable byte in one call, then backtrack through the results.
        is_long = remaining > LONG_WORD_BYTES
        for last, length, shift, salt in zip(
            *(arr[is_long] for arr in (positions, remaining, shifts, salts))
        ):
            indices = np.arange(last + 1 - length, last + 1)
            sampled = np.zeros(length, np.int32)
            can_end = lattice.is_reached[indices + shift]
            sampled[can_end] = _sample_lattice_edges(
                lattice,
                indices[can_end] + shift,
                salt + indices[can_end].astype(np.uint64),
            )
            spans = self.sizes[sampled].tolist()
            path = [int(length) - 1]
            while (previous := path[-1] - spans[path[-1]]) >= 0:
                path.append(previous)
            selected[indices[path]] = sampled[path]
        positions, remaining, shifts, salts = (
            arr[~is_long] for arr in (positions, remaining, shifts, salts)
        )
        while len(positions):
            selected[positions] = pieces = _sample_lattice_edges(
                lattice, positions + shifts, salts + positions.astype(np.uint64)
            )
            spans = self.sizes[pieces]
            active = np.flatnonzero(remaining > spans)
            positions, remaining = (positions - spans)[active], (remaining - spans)[
                active
            ]
            shifts, salts = shifts[active], salts[active]
        is_piece_end = selected != _NO_PIECE
        offsets = lengths_to_offsets(sum_runs(is_piece_end, lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, selected[is_piece_end], mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, skipping control pieces and out-of-range ids."""
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.sizes))
        content, piece_lengths = get_bytes_and_lengths(
            self.spellings.take(pa.array(ids, mask=~is_valid))
        )
        list_lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = split_bytes_at_offsets(
            content, lengths_to_offsets(sum_runs(piece_lengths, list_lengths))
        )
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(id_lists.is_null(), None, texts)


def _normalise(
    scores: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Convert each run of log weights to cumulative probabilities in place, and return its log-sum-exp."""
    non_empty = counts > 0
    log_sums = np.full(len(counts), -np.inf)
    offsets = offsets[non_empty]
    counts = counts[non_empty]
    max_scores = np.maximum.reduceat(scores, offsets)
    np.exp(
        scores - np.repeat(np.where(np.isinf(max_scores), 0, max_scores), counts),
        out=scores,
    )
    for i in range(1, counts.max(initial=0)):
        indices = offsets[counts > i] + i
        scores[indices] += scores[indices - 1]
    sums = np.maximum(scores[offsets + counts - 1], np.finfo(float).tiny)
    scores /= np.repeat(sums, counts)
    log_sums[non_empty] = max_scores + np.log(sums)
    return log_sums


@lru_cache(1)
def _get_cached_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def sample_pieces(
    docs: DataFrame,
    model: bytes,
    *,
    alpha: float = 0.3,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample a segmentation for each input row and return `doc_id`, `piece_ids` and `lossless`.

    `model` is a serialised SentencePiece model. An `alpha` of 0 samples segmentations uniformly,
    and higher values favour the more probable ones; change `seed` for each epoch. `lossless` is
    true if the ids decode back to the text.

    Null text yields null ids and empty text an empty array. Invalid UTF-8 is first replaced with U+FFFD.
    There is no length limit on texts or on runs without a space: sampling always uses the full lattice.
    Rows with the same id, including null, use the same random numbers. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(F.lit(seed), column(id_column)).alias("key"),
        F.make_valid_utf8(column(text_column).cast("string")).alias("text"),
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_model = _get_cached_model(model_broadcast.value)
        for batch in rebatch_by_text_bytes(batches, _SLICE_BYTES):
            ids = piece_model.sample(batch["text"], batch["key"].to_numpy(), alpha)
            lossless = pc.equal(
                piece_model.decode(ids), batch["text"].cast(pa.binary())
            ).fill_null(True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "piece_ids": ids, "lossless": lossless}
            )

    return map_batches(
        texts_df,
        sample_batches,
        f"doc_id {get_ddl_type(texts_df, 'doc_id')}, piece_ids array<int>, lossless boolean",
    )


def decoded_text(df: DataFrame, model: bytes, ids_column: str = "piece_ids") -> Column:
    """Return a column that decodes piece ids to text. Nulls stay null, and invalid UTF-8 becomes U+FFFD."""
    ship_library(df.sparkSession)
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)

    def decode_pieces(id_lists):
        return _get_cached_model(model_broadcast.value).decode(id_lists)

    return F.make_valid_utf8(
        F.arrow_udf(decode_pieces, "binary")(column(ids_column)).cast("string")
    )
