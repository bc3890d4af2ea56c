"""Tests for sequence packing, using tokenization of whole texts as the reference."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpus import make_edge_case_rows
from trendlake.llm import tokenizing
from trendlake.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from trendlake.llm.queries import WORD_TOKENIZER
from trendlake.llm.tokenizing import TextEncoder, read_tokenizer_file

TOKENIZER_BYTES = read_tokenizer_file(WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_buffer(TOKENIZER_BYTES)
ENCODER = TextEncoder(TOKENIZER_BYTES)


def reference_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches(encoder, texts, tokenizer=TOKENIZER):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths))[:-1]
    ] == [reference_token_ids(t, tokenizer) for t in texts]


@settings(max_examples=300)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x17F) | st.sampled_from(" 'stΣ́."))
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    assert_encoding_matches(ENCODER, texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch, some_prose):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 500)
    encoder = TextEncoder(TOKENIZER_BYTES)
    for _ in range(4):
        assert_encoding_matches(encoder, [some_prose(60, "de"), some_prose(60, "es")])


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    tokenizer_bytes = read_tokenizer_file("byte_bpe_50k.json")
    assert_encoding_matches(
        TextEncoder(tokenizer_bytes),
        ["Two  words\n", "", " é"],
        Tokenizer.from_buffer(tokenizer_bytes),
    )


@pytest.mark.parametrize("length", [7, 2048])
def test_chunks_fill_sequences_contiguously_and_preserve_all_tokens(
    odd_documents, length
):
    chunks = collect_rows(
        pack_documents(odd_documents, TOKENIZER_BYTES, end_id=1, sequence_length=length)
    )
    chunks.sort(key=lambda chunk: (chunk["sequence_id"], chunk["offset"]))
    global_offset, actual = 0, []
    for chunk in chunks:
        assert (chunk["sequence_id"], chunk["offset"]) == divmod(global_offset, length)
        assert 0 < chunk["length"] <= length - chunk["offset"]
        if chunk["start"] == 0:
            actual.append((chunk["doc_id"], chunk["doc_tokens"], []))
        assert (chunk["doc_id"], chunk["start"]) == (actual[-1][0], len(actual[-1][2]))
        actual[-1][2].extend(np.frombuffer(chunk["ids"], ID_TYPE).tolist())
        global_offset += chunk["length"]
    expected = [
        (doc_id, len(reference_token_ids(text)) + 1, (*reference_token_ids(text), 1))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter((doc_id, n, tuple(ids)) for doc_id, n, ids in actual) == Counter(
        expected
    )


@pytest.mark.parametrize(("n_ids", "last_length"), [(11, 8), (12, 4)])
def test_last_sequence_is_padded_only_if_length_is_not_power_of_two(
    documents, n_ids, last_length
):
    chunks_df = pack_documents(
        documents(["a " * (n_ids - 2), None], 1),
        TOKENIZER_BYTES,
        end_id=1,
        sequence_length=8,
    )
    first, last = collect_rows(
        assemble_sequences(chunks_df, pad_id=0, sequence_length=8).orderBy(
            "sequence_id"
        )
    )
    ids = np.frombuffer(first["ids"] + last["ids"], ID_TYPE).tolist()
    assert (first["n_tokens"], last["n_tokens"], len(ids)) == (
        8,
        n_ids - 8,
        8 + last_length,
    )
    assert Counter(ids[:n_ids]) == {
        reference_token_ids("a")[0]: n_ids - 2,
        1: 2,
    } and not any(ids[n_ids:])
    assert (
        len(
            [
                key
                for key, _ in groupby(
                    boundary["doc_id"]
                    for boundary in first["boundaries"] + last["boundaries"]
                )
            ]
        )
        == 2
    )


def test_empty_input_returns_no_chunks(documents):
    assert collect_rows(pack_documents(documents([]), TOKENIZER_BYTES, end_id=1)) == []
