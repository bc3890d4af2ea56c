"""Encode texts as token ids using a `tokenizers` file.

A tokenizer that discards whitespace encodes text word by word, and most words in a corpus repeat.
Each Python worker therefore caches the token ids of the words it has seen.
"""

import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendlake.llm.arrays import sum_runs, lengths_to_offsets, split_words

MAX_REMEMBERED_BYTES = 48 << 20

# Latin letters plus trailing punctuation, which a lowercasing word tokenizer only needs to split.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Code points that byte-level vocabularies use for the non-printable bytes 0x80 to 0xA0 and 0xAD.
_PRINTABLE_BYTES = {
    byte: 0x122 + index for index, byte in enumerate([*range(0x80, 0xA1), 0xAD])
}

# The per-word fast path is enabled only if it matches the tokenizer's own output for this text.
_PROBE_TEXT = " Hello,  wörld!!\tÉTÉ à\nit's 42 (naïve) Straße.*** a.b\r\nÍndice; x y \n\n日本語 end. "


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def _to_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._ending_ids = lru_cache(4096)(self._library_ids)
        self._words = pa.array([], pa.string())
        self._ids = _to_list_array([])
        probe_words = [word for word in re.split(r"[ \t-\r]", _PROBE_TEXT) if word]
        self._by_word = self._library_ids(_PROBE_TEXT) == [
            *chain.from_iterable(map(self._word_ids, probe_words))
        ]

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            return self._library_ids(word)
        letters = match[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_PRINTABLE_BYTES)
        return [token.id for token in self._merge(letters)] + self._ending_ids(match[2])

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = _to_list_array(
            [self._word_ids(word) for word in new_words.to_numpy(zero_copy_only=False)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words = split_words(texts.cast(pa.string()))
            id_lists = self._vocabulary_ids(words.vocabulary).take(words.codes)
            lengths = sum_runs(pc.list_value_length(id_lists).to_numpy(), words.lengths)
        else:
            id_lists = _to_list_array(
                [self._library_ids(text) for text in texts.to_pylist()]
            )
            lengths = pc.list_value_length(id_lists).to_numpy().astype(np.int64)
        return id_lists.flatten().to_numpy(), lengths


@lru_cache(1)
def worker_encoder(definition: bytes) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TextEncoder(definition)
