"""NumPy helpers for ragged arrays, stored as variable-length runs of values in one flat array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each run of values with `ufunc`, returning 0 for empty runs."""
    result = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=result.dtype
    )
    return result


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of booleans or integers."""
    return reduce_runs(np.add, values, lengths, np.int64)


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort 64-bit keys by their high bits.

    Packing the index into the key and sorting the result is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    packed = (keys - keys.min()).view(np.uint64)
    packed >>= np.uint64(max(int(packed.max()).bit_length() + index_bits - 64, 0))
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    return packed.view(np.int64)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up 64-bit `keys`, returning a match mask and the indices of the matches in `sorted_keys`."""
    if not len(sorted_keys) or not len(keys):
        return np.zeros(len(keys), bool), np.empty(0, np.intp)
    # Probing in sorted order improves CPU cache locality on large tables.
    order = _approximate_argsort(keys)
    probe_keys = keys[order]
    indices = np.empty(len(keys), np.intp)
    insertion_points = np.searchsorted(sorted_keys[:-1], probe_keys)
    indices[order] = np.where(
        sorted_keys[insertion_points] == probe_keys, insertion_points, -1
    )
    return indices >= 0, indices[indices >= 0]


def get_bytes_and_lengths(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the byte length of each. Nulls count as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def split_bytes_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View an array's bytes as an Arrow binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize on ASCII whitespace. `codes` index into `vocabulary`; `lengths` is the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(encoded.dictionary, codes[is_word], sum_runs(is_word, lengths))
