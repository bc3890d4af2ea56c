"""Pack documents into fixed-length training sequences by concatenating and then splitting them.

The first pass tokenizes the documents and records each one's offset within its partition. A prefix sum
over the partition totals converts these to global offsets. The second pass splits each document at
multiples of the sequence length. No tokens are shuffled, and only the last sequence can be incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.arrays import split_bytes_at_offsets, lengths_to_offsets
from trendlake.llm.batches import (
    get_ddl_type,
    map_batches,
    rebatch_by_text_bytes,
    sanitize_text,
)
from trendlake.llm.tokenizing import worker_encoder
from trendlake.session import broadcast_if_small, materialize

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def _encode_documents(docs: DataFrame, tokenizer: bytes, end_id: int) -> DataFrame:
    """Return each document's token ids, partition id and token offset within that partition."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        batch_offset = 0
        for batch in rebatch_by_text_bytes(batches):
            ids, lengths = encoder.encode(batch["text"])
            ids = np.insert(ids, lengths_to_offsets(lengths)[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            offsets = lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(lengths), TaskContext.get().partitionId(), np.int32
                    ),
                    "in_part": batch_offset + offsets[:-1],
                    "doc_tokens": lengths + 1,
                    "ids": split_bytes_at_offsets(ids, offsets * ID_TYPE.itemsize),
                }
            )
            batch_offset += len(ids)

    schema = f"doc_id {get_ddl_type(docs, 'doc_id')}, part int, in_part long, doc_tokens long, ids binary"
    return map_batches(docs, encode_batches, schema)


def _partition_offsets(encoded: DataFrame) -> DataFrame:
    """Return each partition's global token offset. The result has one row per partition, not per document."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    running_total = F.sum("total").over(Window.orderBy("part"))
    return totals.select("part", (running_total - F.col("total")).alias("part_start"))


def _sequence_index(token_offset: Column, sequence_length: int) -> Column:
    return F.call_function("div", token_offset, F.lit(sequence_length))


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    *,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into segments that fill sequences of `sequence_length` tokens.

    `tokenizer` is the content of a `tokenizers` file, and `end_id` is appended to each document. Each
    output row is a segment with its boundaries: `doc_id`, `start` (token offset in the document),
    `length`, `doc_tokens`, `sequence_id`, `offset` (token offset in the sequence) and `ids`.

    Documents are packed in input order. A null or empty text is encoded as `end_id` alone.
    A long text spans as many sequences as it needs. Every row is packed, including rows with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    texts = docs.select(
        column(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    # Materialize so that both passes see the same partitions, even if an executor is lost between them.
    encoded = materialize(
        _encode_documents(texts, tokenizer, end_id), compression="zstd"
    )
    partition_offsets = broadcast_if_small(
        materialize(_partition_offsets(encoded)), max_rows=4_000_000
    )

    doc_start = F.col("part_start") + F.col("in_part")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        _sequence_index(doc_start, sequence_length),
        _sequence_index(doc_end - 1, sequence_length),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    bytes_per_id = ID_TYPE.itemsize
    return (
        encoded.join(partition_offsets, "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            F.substr(
                "ids",
                (start * bytes_per_id + 1).cast("int"),
                (length * bytes_per_id).cast("int"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate segments into one row per sequence, with `ids`, `n_tokens` and document `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
