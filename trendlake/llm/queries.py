"""Queries that run each operator on its full input table with production parameters.

The data directory contains `documents`, `labels`, `embeddings`, `pages` and `conversations`, each as `<name>.parquet`.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.archiving import archive_pages, read_archived_pages
from trendlake.llm.conversations import repair_conversations
from trendlake.llm.embeddings import find_similar_vectors
from trendlake.llm.hard_negatives import mine_hard_negatives
from trendlake.llm.html_extraction import extract_main_text
from trendlake.llm.katz import score_texts, train_katz
from trendlake.llm.language import detect_language, train_language_model
from trendlake.llm.licenses import scan_licenses
from trendlake.llm.minhash import MinHashConfig, find_near_duplicates
from trendlake.llm.packing import pack_documents
from trendlake.llm.pieces import sample_pieces
from trendlake.llm.quality_classifier import fit_trees, quality_score
from trendlake.llm.quality_rules import apply_rules, learn_rules
from trendlake.llm.statistics import sample_labelled_examples
from trendlake.llm.tokenizing import read_tokenizer_file
from trendlake.session import ensure_parallelism, get_checkpoint_dir
from trendlake.sources.inputs import input_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the boundary records with a token id checksum."""
    pieces_df = pack_documents(
        _read_documents(spark, data_dir),
        read_tokenizer_file(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT_ID,
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=3, min_percent=85)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new subdirectory of the checkpoint directory and read the archive back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = f"{get_checkpoint_dir(spark)}/archives/{uuid4().hex}"
    archive_pages(pages, archive_dir)
    archived_df = read_archived_pages(spark, archive_dir, partitionBytes=str(16 << 20))
    return archived_df.withColumns(
        {
            name: F.col(name).cast(pages.schema["page_id"].dataType)
            for name in ("page_id", "refers_to")
        }
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in code points."""
    texts_df = extract_main_text(
        ensure_parallelism(read_table(spark, data_dir, "pages"))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a Katz backoff model trained on 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(5, 1)
    model = train_katz(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's statistics and filter result."""
    docs = _read_documents(spark, data_dir)
    results_df = apply_rules(
        docs,
        learn_rules(
            *sample_labelled_examples(docs, read_table(spark, data_dir, "labels"))
        ),
    )
    return results_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one SentencePiece segmentation per document and report whether it decodes back to the text."""
    sampled_df = sample_pieces(
        _read_documents(spark, data_dir), read_tokenizer_file(PIECE_MODEL)
    )
    return sampled_df.withColumn("n_pieces", F.array_size("piece_ids").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with a model trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(4, 2)
    prediction = detect_language(docs, train_language_model(docs.filter(~is_held_out)))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.accepted",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with gradient-boosted trees trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    model = fit_trees(
        *sample_labelled_examples(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
        )
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(docs, model).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's repaired turns, along with the issues found and the edits applied."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets from all embeddings, using every 100th `vec_id` as an anchor."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )
