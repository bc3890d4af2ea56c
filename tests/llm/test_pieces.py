"""Tests for subword segmentation sampling against exhaustive enumeration and the SentencePiece library."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import collect_rows
from tests.llm.corpus import make_edge_case_rows
from trendlake.llm import pieces
from trendlake.llm.pieces import PieceModel, decoded_text, sample_pieces
from trendlake.llm.queries import PIECE_MODEL
from trendlake.llm.tokenizing import read_tokenizer_file

MODEL_PROTO = read_tokenizer_file(PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_PROTO)
MODEL = PieceModel(MODEL_PROTO)


def enumerate_segmentations(text):
    if not text:
        yield ()
        return
    prefixes = [
        ((piece_id,), length)
        for length in range(1, len(text) + 1)
        if (piece_id := REFERENCE_PROCESSOR.piece_to_id(text[:length]))
    ]
    if not REFERENCE_PROCESSOR.piece_to_id(text[0]):
        prefixes.append(
            (
                tuple(
                    REFERENCE_PROCESSOR.piece_to_id(f"<0x{byte:02X}>")
                    for byte in text[0].encode()
                ),
                1,
            )
        )
    for prefix_ids, length in prefixes:
        yield from (
            (*prefix_ids, *suffix_ids)
            for suffix_ids in enumerate_segmentations(text[length:])
        )


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("an  été\n𓀀in", 0.3), ("tokens", 1.0)]
)
def test_sample_frequencies_match_segmentation_probabilities(text, alpha):
    paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * MODEL.log_chances[list(path)].sum()) for path in paths
    }
    n_samples = 40_000
    total_weight = sum(weights.values())
    sample_counts = Counter(
        map(
            tuple,
            MODEL.sample(
                pa.array([text] * n_samples), np.arange(n_samples), alpha
            ).to_pylist(),
        )
    )
    assert sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = n_samples * weight / total_weight
        assert abs(sample_counts[path] - expected) < 5 * math.sqrt(expected) + 2


@settings(max_examples=200)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\né<>0x"), min_size=1))
def test_arbitrary_text_round_trips(texts):
    ids = MODEL.sample(pa.array(texts, pa.string()), np.arange(len(texts)), 0.1)
    assert MODEL.decode(ids).cast(pa.string()).to_pylist() == texts


def test_sentencepiece_decodes_sampled_ids_to_original_text(some_prose):
    text = f" {some_prose(200, 'de')}\n\t𓀀  x "
    assert (
        REFERENCE_PROCESSOR.decode(
            MODEL.sample(pa.array([text]), np.arange(1), 0.3)[0].as_py()
        )
        == text
    )


@pytest.mark.parametrize("unit", ["xé日", "the"])
def test_long_text_without_spaces_is_segmented_on_character_boundaries(unit):
    text = unit * 400_000
    ids = MODEL.sample(pa.array([text]), np.arange(1), 0.3)
    assert MODEL.decode(ids)[0].as_py() == text.encode()
    assert not any(map(REFERENCE_PROCESSOR.is_byte, np.unique(ids.flatten()).tolist()))


def test_chunking_long_runs_does_not_change_samples(monkeypatch, some_prose):
    runs = [
        some_prose(700).replace(" ", ""),
        "日本語のé𓀀text" * 150,
        "=" * 2_500,
        " " * 2_000 + "x",
    ]
    texts, keys = pa.array(runs * 25), np.arange(100)
    monkeypatch.setattr(pieces, "_STRETCH_BYTES", 500)
    chunked_samples = MODEL.sample(texts, keys, 0.3)
    monkeypatch.setattr(pieces, "LONG_WORD_BYTES", 10**9)
    assert chunked_samples == MODEL.sample(texts, keys, 0.3)


def test_samples_depend_on_seed_and_key_but_not_on_partitioning(documents, some_prose):
    texts = [some_prose(40)] * 6

    def sample_piece_ids(n_partitions, seed):
        rows = (
            sample_pieces(documents(texts, n_partitions), MODEL_PROTO, seed=seed)
            .orderBy("doc_id")
            .collect()
        )
        return [tuple(row.piece_ids) for row in rows]

    baseline = sample_piece_ids(1, 1)
    assert (
        baseline == sample_piece_ids(4, 1) != sample_piece_ids(1, 2)
        and len(set(baseline)) == 6
    )


def test_edge_case_rows_round_trip(spark, odd_documents, documents):
    sampled_df = sample_pieces(odd_documents, MODEL_PROTO)
    rows = sampled_df.select(
        "doc_id", decoded_text(sampled_df, MODEL_PROTO), "lossless"
    ).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (*row, True) for row in make_edge_case_rows()
    )
    assert collect_rows(sample_pieces(documents([]), MODEL_PROTO)) == []
    invalid_ids_df = spark.createDataFrame(
        [([1, None, -5, 99_999, 258, 2],)], "piece_ids array<int>"
    )
    assert (
        invalid_ids_df.select(decoded_text(invalid_ids_df, MODEL_PROTO)).first()[0]
        == "�"
    )
