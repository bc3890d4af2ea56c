"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

import base64
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import prose, query_corpus_rows, tokenize_words
from trendlake.llm import __main__ as command_line
from trendlake.llm import definitions, queries
from trendlake.llm.packing import ID_TYPE
from trendlake.llm.tokenizing import read_tokenizer_file
from trendlake.session import get_checkpoint_dir
from trendlake.sources.storage import Storage


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return sample_data("sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return {
        row["doc_id"]: row
        for row in query_corpus_rows(
            "FROM documents LEFT JOIN labels USING (doc_id)", data_dir
        )
    }


def assign_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, definitions.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_vectors, definitions.NEAR_DUPLICATE_VECTORS),
        (queries.document_licenses, definitions.BASE_LICENSE_POSITIONS),
        (queries.rule_verdicts, definitions.BASE_QUALITY_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_definition(spark, data_dir, query, sql):
    expected = query_corpus_rows(sql, data_dir)
    assert_same_rows(
        collect_rows(query(spark, data_dir).select(*expected[0])), expected
    )


def test_packed_piece_checksums_match_token_ids(spark, data_dir, docs):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.WORD_TOKENIZER))
    token_ids = {
        doc_id: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc_id, doc in docs.items()
    }
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    assert sum(piece["length"] for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(piece_token_ids, ID_TYPE).tobytes()
        )


def test_page_archive_round_trips_all_pages(spark, data_dir):
    pages = query_corpus_rows("FROM pages", data_dir)
    expected = {
        page["page_id"]: base64.b32encode(
            hashlib.sha1(page["html"].encode()).digest()
        ).decode()
        for page in pages
    }
    assert (
        dict(
            queries.page_archive(spark, data_dir)
            .select("page_id", "payload_digest")
            .collect()
        )
        == expected
    )


def test_held_out_likelihood_exceeds_baseline(spark, data_dir, docs):
    rows = collect_rows(queries.document_likelihoods(spark, data_dir))
    n_train_tokens = sum(
        len(tokenize_words(doc["text"])) + 1
        for doc in docs.values()
        if assign_fold(doc, 5) != 1
    )
    assert len(rows) == len(docs) and {row["train_tokens"] for row in rows} == {
        n_train_tokens
    }
    assert all(row["held_out"] == (assign_fold(row, 5) == 1) for row in rows)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_cli_runs_query(spark, data_dir, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document_licenses", "--data", data_dir, "--out", f"{tmp_path}/result"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(docs)


def test_every_segmentation_is_lossless(spark, data_dir, docs):
    assert queries.sampled_segmentations(spark, data_dir).filter(
        "lossless"
    ).count() == len(docs)


def test_language_identification_accuracy_on_held_out_fold(spark, data_dir, docs):
    rows = [
        row
        for row in collect_rows(queries.document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert {assign_fold(row, 4) for row in rows} == {2}
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"] and row["accepted"]
                for row in rows
            ]
        )
        > 0.97
    )


def test_quality_classifier_beats_majority_class_baseline(spark, data_dir, docs):
    rows = [
        row
        for row in collect_rows(queries.document_quality(spark, data_dir))
        if row["held_out"]
    ]
    pairs = [
        (row["predicted"], docs[row["doc_id"]]["quality"])
        for row in rows
        if docs[row["doc_id"]]["quality"] is not None
    ]
    n_errors = sum(predicted != label for predicted, label in pairs)
    assert n_errors < 0.6 * min(Counter(label for _, label in pairs).values())


def test_stages_filter_bad_rows_and_keep_clean_documents(spark, data_dir):
    rng = random.Random(6)
    documents_df = queries.read_table(spark, data_dir, "documents")
    clean_text = query_corpus_rows(
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000 "
        "AND NOT regexp_matches(text, '[|#!]') ORDER BY doc_id LIMIT 1",
        data_dir,
    )[0]["text"]
    # Synthetic rows: text with no letters, low-quality text, a near-duplicate, and null text.
    injected_texts = {
        -1: "123 456 " * 40,
        -2: prose(rng, 200).replace(" ", "### "),
        9_001: f"{clean_text} end",
        None: None,
    }
    current_df = documents_df.union(
        spark.createDataFrame(
            [(*row, None, None, None) for row in injected_texts.items()],
            documents_df.schema,
        )
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current_df = spark.createDataFrame(stage(spark, current_df, data_dir).toArrow())
        assert current_df.dtypes == documents_df.dtypes
        ids_by_stage.append(
            {doc_id for (doc_id,) in current_df.select("doc_id").collect()}
        )
    assert [ids & injected_texts.keys() for ids in ids_by_stage] == [
        {-2, 9_001},
        {9_001},
        set(),
    ]
    assert (
        len(ids_by_stage[0]) > 980
        and len(ids_by_stage[1]) > 750
        and len(ids_by_stage[2]) > 0.8 * len(ids_by_stage[1])
    )
    assert current_df.count() == current_df.select("text").distinct().count()


def test_language_stage_keeps_most_documents_with_shared_passages(spark, data_dir):
    documents_df = queries.read_table(spark, data_dir, "documents")
    passage = (
        documents_df.filter("lang = 'en' AND n_chars > 400")
        .orderBy("doc_id")
        .first()
        .text[:400]
    )
    text_with_passage = F.when(
        F.col("doc_id") % 4 == 0, F.concat_ws("\n", "text", F.lit(passage))
    ).otherwise(F.col("text"))
    assert (
        corpus_pipeline.identify_languages(
            spark, documents_df.withColumn("text", text_with_passage), data_dir
        ).count()
        > 980
    )


def test_pipeline_packs_retained_documents_and_cleans_up_intermediate_output(
    spark, sample_data
):
    step_storage = Storage(spark, f"{get_checkpoint_dir(spark)}/trendlake_steps")
    n_entries_before = len(step_storage.entries())
    pieces_df = corpus_pipeline.run(spark, sample_data("sf0.001"))
    assert (
        pieces_df.filter("start = 0").count()
        == pieces_df.select("doc_id").distinct().count()
        > 100
    )
    assert (
        pieces_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` <> 2048")
        .count()
        <= 1
    )
    assert len(step_storage.entries()) == n_entries_before + 1


def test_stages_handle_duplicate_rows_and_very_long_texts(spark, data_dir):
    clean_rows = query_corpus_rows(
        "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en' "
        "AND n_chars > 3000 AND NOT regexp_matches(text, '[|#!]') ORDER BY text",
        data_dir,
    )
    first_text = clean_rows[0]["text"]
    long_text = "\n".join(row["text"] for row in clean_rows[1:]) * 4
    assert len(long_text) > 300_000
    rows = [
        (1, first_text, "en"),
        (1, first_text, "en"),
        (2, long_text, "en"),
        (3, None, None),
        (4, "", "en"),
    ]
    input_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stage_outputs = [
        stage(spark, input_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    stage_outputs[-1] = stage_outputs[-1].filter("start = 0")
    ids_by_stage = [
        sorted(doc_id for (doc_id,) in df.select("doc_id").collect())
        for df in stage_outputs
    ]
    assert ids_by_stage == [[1, 1, 2], [1, 1], [1, 2, 3, 4], [1, 1, 2, 3, 4]]
    unlabelled_df = input_df.withColumn("lang", F.lit(None))
    assert (
        corpus_pipeline.identify_languages(spark, unlabelled_df, data_dir).count() == 3
    )


@pytest.mark.parametrize("n_rows", [0, 99])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, data_dir, odd_documents, stage, n_rows
):
    input_df = odd_documents.withColumn(
        "lang", F.when(F.col("doc_id") > 3, "en")
    ).limit(n_rows)
    result_df = stage(spark, input_df, data_dir)
    assert result_df.isEmpty() == (n_rows == 0)
    assert (
        result_df.columns == input_df.columns or stage is corpus_pipeline.pack_sequences
    )
