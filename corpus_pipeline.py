"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage and fits any model it needs on that data. All but
the last preserve their input columns, regardless of column names. Texts are evaluated in full,
without truncation, and every stage accepts an empty DataFrame.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm.language import (
    UNDETERMINED,
    filter_by_language,
    train_language_model,
)
from trendlake.llm.minhash import drop_near_duplicates
from trendlake.llm.packing import pack_documents
from trendlake.llm.quality_rules import filter_by_rules, learn_rules
from trendlake.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER, read_table
from trendlake.llm.statistics import sample_labelled_examples
from trendlake.llm.tokenizing import read_tokenizer_file
from trendlake.session import Steps, ensure_parallelism, temporary_steps

logger = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is uncertain or whose text is null or contains no letters.

    A document does not need a `lang` label to be kept. If no document has one, no model can be
    trained, so every document containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = train_language_model(docs)
    if model.languages == [UNDETERMINED]:
        logger.warning(
            "No document names its language, so only those without a letter are dropped"
        )
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return filter_by_language(ensure_parallelism(docs), model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or rejected by a rule learned from `labels`.

    Duplicate rows are kept or dropped together.
    """
    docs = ensure_parallelism(docs)
    return filter_by_rules(
        docs,
        learn_rules(
            *sample_labelled_examples(docs, read_table(spark, sf_dir, "labels"))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. Texts that are null or have no words never match and are all kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows into chunks packed into 2,048-token sequences, treating null text as empty.

    Duplicate rows are packed once per occurrence.
    """
    return pack_documents(
        ensure_parallelism(docs),
        read_tokenizer_file(WORD_TOKENIZER),
        end_id=END_OF_DOCUMENT_ID,
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each to Parquet. Only the final files are retained."""
    docs = read_table(spark, sf_dir, "documents")
    steps = Steps()
    for _, stage in STAGES:
        with temporary_steps():
            docs = steps.advance(stage(spark, docs, sf_dir))
    return docs
