"""The `warc` Spark data source.

The reader plans partitions by file size. Filters on header columns are pushed down to the scan,
which parses each record's headers first and skips payloads that are not needed.
Spark 4.1 reuses the filters last pushed to a Python source for all other queries on the same
DataFrame, which would drop rows. Pushdown is therefore enabled only via `read_warc`, which prevents this.
Files are opened through Arrow, so a path may be local or on HDFS, S3 or GCS.

Read options:
  payloads        'false' leaves `http_status` and `payload` null and reads only headers.
  extraHeaders    Comma-separated header names to expose as columns, such as Page-ID as `page_id`.
  partitionBytes  Small files are packed into partitions up to this size (128 MiB). Files are never split.
  onDamage        'fail', or 'report' to emit one row with an `error` for the rest of a corrupt file.

The writer takes the columns `headers` (a map) and `block`, and rolls over to a new file every `fileBytes`.
"""

import io
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from trendlake.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records,
    parse_http_response,
)
from trendlake.session import register_source
from trendlake.sources.executor_files import resolve_file_system
from trendlake.sources.storage import Storage

# Standard WARC headers exposed as columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
    "content_length": "content-length",
}

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, allowed_values: value in allowed_values,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_PENDING_PREFIX = "_pending-"
_FIXED_FILTERS_OPTION = "fixedFilters"


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    extra_headers = (
        name.strip().lower() for name in options.get("extraHeaders", "").split(",")
    )
    return HEADER_COLUMNS | {
        name.replace("-", "_"): name for name in extra_headers if name
    }


@dataclass
class _WarcPartition(source.InputPartition):
    paths: list[str]


class WarcReader(source.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path, self._schema = options["path"], schema
        self._columns = _header_columns(options)
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._reports_damage = {"fail": False, "report": True}[
            options.get("onDamage", "fail")
        ]
        self._partition_bytes = int(options.get("partitionBytes", _DEFAULT_BYTES))
        self._takes_filters = options.get(_FIXED_FILTERS_OPTION) == "true"
        self._pushed: list[source.Filter] = []

    def _can_push(self, condition: source.Filter) -> bool:
        predicate = condition.child if isinstance(condition, source.Not) else condition
        is_supported = type(predicate) in (
            *_COMPARISONS,
            source.IsNull,
            source.IsNotNull,
        )
        in_list_has_null = isinstance(predicate, source.In) and None in predicate.value
        return (
            self._takes_filters
            and is_supported
            and not in_list_has_null
            and ".".join(predicate.attribute) in self._columns
        )

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._pushed = [condition for condition in filters if self._can_push(condition)]
        return [condition for condition in filters if not self._can_push(condition)]

    def _value(self, headers: Mapping[str, str], name: str) -> str | int | None:
        value = headers.get(self._columns[name])
        return int(value) if value and name == "content_length" else value

    def _holds(
        self, condition: source.Filter, headers: Mapping[str, str]
    ) -> bool | None:
        """Evaluate a filter against the headers using SQL three-valued logic."""
        if isinstance(condition, source.Not):
            child_result = self._holds(condition.child, headers)
            return None if child_result is None else not child_result
        value = self._value(headers, condition.attribute[0])
        if isinstance(condition, (source.IsNull, source.IsNotNull)):
            return (value is None) == isinstance(condition, source.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(condition)](value, condition.value)
        )

    def _wanted(self, headers: Mapping[str, str]) -> bool:
        return all(self._holds(condition, headers) for condition in self._pushed)

    def partitions(self) -> list[_WarcPartition]:
        filesystem, root = resolve_file_system(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            visible = (
                file
                for file in entries
                if not any(prefix in file.path[len(root) :] for prefix in ("/_", "/."))
            )
            files = [
                file
                for file in visible
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        partitions, remaining_bytes = [], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if not partitions or file.size > remaining_bytes:
                partitions.append(_WarcPartition([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions or [_WarcPartition([])]

    def _row(self, path: str, record: WarcRecord) -> dict:
        status, payload = None, record.block
        if payload is not None and record.headers.get("content-type", "").startswith(
            "application/http"
        ):
            status, payload = parse_http_response(payload)
        row = {
            "file": path,
            "offset": record.offset,
            "headers": record.headers,
            "http_status": status,
            "payload": payload,
        }
        return row | {name: self._value(record.headers, name) for name in self._columns}

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
            try:
                yield from (
                    self._row(path, record)
                    for record in read_records(file, self._wanted, self._with_payloads)
                )
            except CorruptArchiveError as error:
                if not self._reports_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                yield {"file": path, "error": str(error)}

    def read(self, partition: _WarcPartition) -> Iterator[pa.RecordBatch]:
        filesystem = resolve_file_system(self._path)[0]
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.paths
        ):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Each task attempt writes its own hidden staging files, which are renamed only on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", _DEFAULT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = resolve_file_system(self._path)
        filesystem.create_dir(root)
        members = (
            encode_record(
                {name: value for name, value in headers or () if value is not None},
                block or b"",
            )
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
            for headers, block in zip(
                *(
                    batch[name][start : start + 256].to_pylist()
                    for name in ("headers", "block")
                )
            )
        )
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{root}/{_PENDING_PREFIX}{file_names[-1]}", None, 1 << 18
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def _for_each_file(
        self,
        messages: Sequence[_WarcCommitMessage | None],
        action: Callable[[fs.FileSystem, str, str], None],
    ) -> None:
        filesystem, root = resolve_file_system(self._path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            action(filesystem, f"{root}/{_PENDING_PREFIX}{name}", f"{root}/{name}")

    def commit(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        self._for_each_file(
            messages,
            lambda filesystem, pending_path, final_path: filesystem.move(
                pending_path, final_path
            ),
        )

    def abort(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        self._for_each_file(
            messages,
            lambda filesystem, pending_path, _: filesystem.delete_file(pending_path),
        )


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        column_types = {"file": StringType(), "offset": LongType()} | dict.fromkeys(
            _header_columns(self.options), StringType()
        )
        column_types |= {
            "content_length": LongType(),
            "headers": MapType(StringType(), StringType()),
            "http_status": IntegerType(),
            "payload": BinaryType(),
            "error": StringType(),
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to: use the mode 'append'")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` and enable the filter pushdown that its reader requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    register_source(spark, WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: str
) -> DataFrame:
    """Read records from a WARC file or, recursively, a directory. An empty one yields no rows.

    Predicates on header columns in `where` are pushed down to the scan; later filters are not. With
    `onDamage='report'`, error rows are always returned and Spark applies `where` after the scan.
    """
    register_warc(spark)
    reader = (
        spark.read.format("warc")
        .options(**options)
        .option(_FIXED_FILTERS_OPTION, "true")
    )
    records = reader.load(Storage(spark, path).qualified_root())
    if {name.lower(): value for name, value in options.items()}.get(
        "ondamage"
    ) == "report":
        where = F.col("error").isNotNull() | (
            F.expr(where) if isinstance(where, str) else where
        )
    # Always true, but acts as a pushdown barrier: Spark never moves a filter past a non-deterministic one.
    return records.where(where).where(F.spark_partition_id() >= 0)
