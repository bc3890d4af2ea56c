"""Parallel reader for CSV files of any size whose quoted values may span multiple lines.

Whether a line break ends a record depends on every preceding quote, so Spark's reader assigns such a
file to a single task. This module splits a file into byte ranges and reads it in two passes, without
shuffling any text:

1. Each range is summarized by its effect on the quote state (inside or outside a quoted value) and by
   the end offset of its last record for either initial state.
2. A prefix scan over the summaries resolves each range's state, and with it the record boundaries.
3. Tasks read the spans between those boundaries and split them into records.

The dialect and the resulting records match `functions.csv`. A task holds one range in memory, or one
line or record if that is longer. Files must not change while they are being read.

Compressed files are not splittable. A single task streams each one twice, for the same two passes and
with the same memory bound.
"""

import hashlib
import io
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import count, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendlake.functions.csv import split_csv_fields, parse_csv_header, is_valid_record
from trendlake.session import materialize, ship_library
from trendlake.sources.executor_files import resolve_file_system, list_files
from trendlake.sources.storage import Storage

# Maximum range size; each task reads several ranges. Small inputs use smaller ranges to keep all cores busy.
RANGE_BYTES = 16 << 20
_MIN_RANGE_BYTES = 256 << 10
_RANGES_PER_TASK = 8

# Maximum number of records per row when a span is returned to Spark.
_RECORDS_PER_PART = 1_000

_QUOTE, _COMMA, _LINE_FEED = b'",\n'

# File extensions of CSV files, including the compressed ones that Arrow can decompress.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst)"
_CSV_SUFFIX_PATTERN = rf"\.csv(?:{_COMPRESSED_SUFFIX_PATTERN})?\z"

_FileOpener = Callable[[], BinaryIO]

_SUMMARY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_settled": pa.bool_(),
        "is_flipped": pa.bool_(),
        "closed_if_outside": pa.int64(),
        "closed_if_inside": pa.int64(),
    }
)
_PART_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "offset": pa.int64(),
        "is_continued": pa.bool_(),
        "header": pa.string(),
        "records": pa.list_(pa.string()),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "start": pa.int64(),
        "digest": pa.string(),
        "header": pa.string(),
    }
)


class _Lines(NamedTuple):
    """The end offset of each line in a buffer, and the quote state at that offset.

    `is_settled` means the state no longer depends on the initial state. `is_flipped` means it is inverted
    relative to the last reset to "outside quotes", or to the initial state if there has been no reset.
    """

    ends: np.ndarray
    is_settled: np.ndarray
    is_flipped: np.ndarray

    @classmethod
    def of(cls, content: bytes) -> "_Lines":
        """Compute the line end offsets and quote states of `content`.

        Only odd-length runs of quotes matter. A run at the start of a field toggles the state. Any other
        run closes a value or is literal text, so it always resets the state to "outside quotes".
        """
        data = np.frombuffer(content, np.uint8)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        is_toggle = (
            (odd_runs == 0)
            | (data[odd_runs - 1] == _COMMA)
            | (data[odd_runs - 1] == _LINE_FEED)
        )
        last_reset = np.maximum.accumulate(
            np.arange(len(odd_runs) + 1) * np.append(False, ~is_toggle)
        )
        line_ends = np.append(np.flatnonzero(data[:-1] == _LINE_FEED) + 1, len(data))
        n_runs = np.searchsorted(odd_runs, line_ends)
        return cls(
            line_ends, last_reset[n_runs] > 0, (n_runs - last_reset[n_runs]) % 2 == 1
        )

    def record_ends(self, begins_inside: bool = False) -> list[int]:
        in_quotes = self.is_flipped ^ (begins_inside & ~self.is_settled)
        return self.ends[~in_quotes].tolist()


def _decode_record(content: bytes) -> str:
    return content.removesuffix(b"\n").removesuffix(b"\r").decode(errors="replace")


def _summarize_range(open_file: _FileOpener, start: int, end: int) -> Iterator[dict]:
    """Yield a quote-state summary of the lines that start in a byte range, if there are any."""
    with open_file() as file:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        start = file.tell()
        content = file.read(end - start - 1) + file.readline() if start < end else b""
    if content:
        lines = _Lines.of(content)
        end_if_outside, end_if_inside = (
            lines.record_ends(begins_inside)[-1:] for begins_inside in (False, True)
        )
        yield {
            "start": start,
            "end": start + len(content),
            "is_settled": bool(lines.is_settled[-1]),
            "is_flipped": bool(lines.is_flipped[-1]),
            "closed_if_outside": start + end_if_outside[0] if end_if_outside else None,
            "closed_if_inside": start + end_if_inside[0] if end_if_inside else None,
        }


def _read_header_with_offset(open_file: _FileOpener) -> tuple[str, int]:
    """Return the first record and its end offset. The file must contain a complete record."""
    buffered_lines, end = [], 0
    with open_file() as file:
        for line in file:
            buffered_lines.append(line)
            end += len(line)
            if _Lines.of(line).record_ends(begins_inside=len(buffered_lines) > 1):
                if header := _decode_record(b"".join(buffered_lines)):
                    return header, end
                buffered_lines = []
    raise OSError("A CSV file changed while it was being read")


def _split_closed_records(
    content: bytes, start: int, read_header: Callable[[], tuple[str, int]]
) -> Iterator[dict]:
    """Split a span into records and yield them in parts, skipping the header and empty lines."""
    bounds = pairwise([0, *_Lines.of(content).record_ends()])
    offset_records = [
        (start + lo, text)
        for lo, hi in bounds
        if (text := _decode_record(content[lo:hi]))
    ]
    if offset_records:
        header, header_end = read_header()
        for i in range(
            int(offset_records[0][0] < header_end),
            len(offset_records),
            _RECORDS_PER_PART,
        ):
            offsets, records = zip(*offset_records[i : i + _RECORDS_PER_PART])
            yield {
                "offset": offsets[0],
                "is_continued": False,
                "header": header,
                "records": records,
            }


def _build_unclosed_part(content: bytes, start: int, is_continued: bool) -> dict:
    return {
        "offset": start,
        "is_continued": is_continued,
        "records": [content.decode(errors="replace")],
    }


def _read_span_parts(
    open_file: _FileOpener, start: int, end: int, last_closed: int
) -> Iterator[dict]:
    """Yield the parts in one span of an uncompressed file whose last complete record ends at `last_closed`."""
    with open_file() as file:
        file.seek(start)
        content = file.read(end - start)
    if start < last_closed:
        yield from _split_closed_records(
            content, start, partial(_read_header_with_offset, open_file)
        )
    else:
        yield _build_unclosed_part(content, start, start > last_closed)


def _read_line_chunks(
    file: BinaryIO, start: int, step: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the rest of a stream as (offset, chunk) pairs, each with about `step` bytes of whole lines."""
    while content := file.read(step - 1) + file.readline():
        yield start, content
        start += len(content)


def _read_stream_parts(open_file: _FileOpener, step: int) -> Iterator[dict]:
    """Yield all parts of a non-seekable file."""
    bounds, in_quotes = [0], False
    with open_file() as file:
        for start, content in _read_line_chunks(file, 0, step):
            last_record_end = _Lines.of(content).record_ends(in_quotes)[-1:]
            bounds += [start + end for end in last_record_end]
            in_quotes = last_record_end != [len(content)]
    read_header = cache(partial(_read_header_with_offset, open_file))
    with open_file() as file:
        for start, end in pairwise(bounds):
            yield from _split_closed_records(file.read(end - start), start, read_header)
        for start, content in _read_line_chunks(file, bounds[-1], step):
            yield _build_unclosed_part(content, start, start > bounds[-1])


def _read_first_record(open_file: _FileOpener) -> str | None:
    """Return the header, if any. One with an unclosed quote is truncated after the line where it opens."""
    start, end, position, in_quotes = 0, 0, 0, False
    with open_file() as file:
        for line in file:
            position += len(line)
            if not in_quotes and not _decode_record(line):
                start = position
            elif not in_quotes or _QUOTE in line.replace(b'""', b""):
                end, in_quotes = position, not _Lines.of(line).record_ends(in_quotes)
                if not in_quotes:
                    break
    with open_file() as file:
        return _decode_record(file.read(end)[start:]) or None


def _hash_blocks(
    open_file: _FileOpener, start: int | None, step: int
) -> Iterator[dict]:
    """Hash the block at `start`, or every block if it is None. The block at offset 0 includes the header."""
    with open_file() as file:
        if start:
            file.seek(start)
        for offset in count(0, step) if start is None else [start]:
            if not (content := file.read(step)):
                return
            header = None if offset else _read_first_record(open_file)
            yield {
                "start": offset,
                "digest": hashlib.sha256(content).hexdigest(),
                "header": header,
            }


def _open(system: fs.FileSystem, path: str) -> BinaryIO:
    open_raw = (
        system.open_input_stream
        if re.search(rf"{_COMPRESSED_SUFFIX_PATTERN}\Z", path)
        else system.open_input_file
    )
    return io.BufferedReader(open_raw(path), 1 << 16)


def _read_on_executors(
    splits_df: DataFrame,
    folder: str,
    n_tasks: int,
    read_fn: Callable[..., Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Call `read_fn` on the executors for each row, passing a file opener and the row's other columns."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = resolve_file_system(folder)
        for split in (row for batch in batches for row in batch.to_pylist()):
            key = split.pop("object_key")
            for row in read_fn(partial(_open, system, f"{root}/{key}"), **split):
                yield pa.RecordBatch.from_pylist([{"object_key": key, **row}], schema)

    return splits_df.repartition(n_tasks, *splits_df.columns).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _is_compressed() -> Column:
    return F.col("object_key").rlike(rf"{_COMPRESSED_SUFFIX_PATTERN}\z")


def _n_tasks(spark: SparkSession, n_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        n_bytes // (_RANGES_PER_TASK * RANGE_BYTES),
    )


def _compute_record_spans(summaries_df: DataFrame) -> DataFrame:
    """Run the prefix scan: assign each range the records ending in it and its share of any unclosed record."""
    file_window = Window.partitionBy("object_key")
    running_window = file_window.orderBy("start")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    flip = F.col("is_flipped").cast("int")
    closed = F.col("closed")
    last_closed = F.col("last_closed")
    flips_before_reset = F.last(
        F.when(F.col("is_settled"), F.col("n_flips") - flip), ignorenulls=True
    ).over(running_window)
    begins_inside = F.lag("ends_inside", 1, False).over(running_window)
    scanned_df = (
        summaries_df.withColumn("n_flips", F.sum(flip).over(running_window))
        .withColumn(
            "ends_inside",
            (F.col("n_flips") - F.coalesce(flips_before_reset, F.lit(0))) % 2 == 1,
        )
        .withColumn(
            "closed",
            F.when(begins_inside, F.col("closed_if_inside")).otherwise(
                F.col("closed_if_outside")
            ),
        )
        .withColumn(
            "closed_before", F.coalesce(F.max(closed).over(preceding_window), F.lit(0))
        )
        .withColumn(
            "last_closed", F.coalesce(F.max(closed).over(file_window), F.lit(0))
        )
    )
    closed_span = (F.col("closed_before"), closed)
    unclosed_span = (F.greatest("start", last_closed), F.col("end"))
    spans = F.stack(F.lit(2), *closed_span, *unclosed_span).alias("start", "end")
    return scanned_df.select("object_key", spans, last_closed).where(
        F.col("start") < F.col("end")
    )


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `object_key`, `landed_at` and `n_bytes` of the CSV files under a folder, compressed or not."""
    return list_files(spark, folder, "*.csv*").where(
        F.col("object_key").rlike(_CSV_SUFFIX_PATTERN)
    )


def read_csv_parts(
    files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files, listed by `object_key` and `n_bytes`, the way `split_csv_files` splits text content.

    Each output row is one part of a file: its `object_key`, starting byte `offset`, the file's `header`
    names and a batch of `records`. A record with an unclosed quote may cover most of a file, so it is
    returned in fragments. Fragments have a null header so they cannot be mistaken for complete records,
    and all but the first have `is_continued` set. Files ending in .gz, .bz2 or .zst are decompressed, and
    their offsets refer to the decompressed bytes.
    """
    spark, files = files.sparkSession, materialize(files.where(F.col("n_bytes") > 0))
    is_compressed = _is_compressed()
    n_bytes, n_compressed = (
        n or 0 for n in files.agg(F.sum("n_bytes"), F.count_if(is_compressed)).first()
    )
    n_tasks = _n_tasks(spark, n_bytes)
    step = min(
        range_bytes, max(n_bytes // (_RANGES_PER_TASK * n_tasks), _MIN_RANGE_BYTES)
    )
    start_offsets = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(step)))
    ranges_df = (
        files.where(~is_compressed)
        .withColumn("start", start_offsets)
        .select(
            "object_key",
            "start",
            F.least(F.col("start") + step, "n_bytes").alias("end"),
        )
    )
    ship_library(spark)
    root = Storage(spark, folder).qualified_root()
    spans_df = _compute_record_spans(
        _read_on_executors(ranges_df, root, n_tasks, _summarize_range, _SUMMARY_SCHEMA)
    )
    parts_df = _read_on_executors(
        spans_df, root, n_tasks, _read_span_parts, _PART_SCHEMA
    )
    if n_compressed:
        compressed_df = files.where(is_compressed).select(
            "object_key", F.lit(step).alias("step")
        )
        parts_df = parts_df.union(
            _read_on_executors(
                compressed_df, root, n_tasks, _read_stream_parts, _PART_SCHEMA
            )
        )
    return parts_df.withColumn("header", parse_csv_header(F.col("header")))


def fingerprint_files(
    files: DataFrame, folder: str, block_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the `header` names and a content `digest` for each listed non-empty file.

    Blocks are hashed in parallel, and the digest is the SHA-256 of the block hashes in order. It therefore
    depends on `block_bytes`, but not on whether or how a file is compressed. `is_all_header` is true if
    the header contains an unclosed quote.
    """
    spark = files.sparkSession
    files = files.where(F.col("n_bytes") > 0)
    start_offsets = F.when(
        ~_is_compressed(),
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(block_bytes)),
    )
    splits_df = files.select(
        "object_key", F.explode_outer(start_offsets).alias("start")
    )
    n_tasks = _n_tasks(spark, files.agg(F.sum("n_bytes")).first()[0] or 0)
    ship_library(spark)
    root = Storage(spark, folder).qualified_root()
    blocks_df = _read_on_executors(
        splits_df, root, n_tasks, partial(_hash_blocks, step=block_bytes), _BLOCK_SCHEMA
    )
    ordered_digests = F.sort_array(F.collect_list(F.struct("start", "digest")))[
        "digest"
    ]
    raw_header = F.max("header")
    is_closed = is_valid_record(
        split_csv_fields(raw_header), F.size(parse_csv_header(raw_header))
    )
    return blocks_df.groupBy("object_key").agg(
        parse_csv_header(raw_header).alias("header"),
        (raw_header.isNotNull() & ~is_closed).alias("is_all_header"),
        F.sha2(F.array_join(ordered_digests, ""), 256).alias("digest"),
    )
