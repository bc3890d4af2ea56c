"""Executor-side access to the chart service: retries, response replay and pagination.

A service is a callable that takes a run ID, a region code and a page token (None for the first page). It
yields one response per attempt, and callers stop at the first usable one. The library includes no client or
credentials: `RetryingService` wraps your own fetch function, and `Recorded` replays a response log.
"""

import json
import math
import time
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendlake.sources.executor_files import resolve_file_system
from trendlake.sources.pages import HTTP_OK, PageFetcher
from trendlake.sources.storage import Storage

# The `chart_pages` columns, followed by the response's pagination state.
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "run_id": pa.int64(),
        "region_code": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "page_token": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "page_no": pa.int32(),
        "is_usable": pa.bool_(),
        "next_token": pa.string(),
        "chain_end": pa.string(),
    }
)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA, prefer_timestamp_ntz=True)

_BATCH_BYTES = 4 << 20

# Recorded responses are sorted by request key and split into shards of about this size, with small row groups.
_REQUEST_KEY = ("region_code", "run_id", "page_token")
_RESPONSES_PER_SHARD = 2_000
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(256 << 10),
    "parquet.page.size.row.check.min": "10",
}


class Response(NamedTuple):
    """The result of one request attempt, uniquely identified by `page_id`."""

    page_id: int
    fetched_at: datetime
    http_status: int
    body: str | None


ChartService = Callable[[int, str, str | None], Iterable[Response]]


@dataclass(frozen=True)
class RetryingService:
    """A live service that retries each request with exponential backoff."""

    fetch: PageFetcher
    n_attempts: int = 3
    first_wait_seconds: float = 1.0

    def __call__(
        self, run_id: int, region_code: str, page_token: str | None
    ) -> Iterator[Response]:
        for attempt in range(self.n_attempts):
            if attempt:
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))
            status, body = self.fetch(region_code, page_token)
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            yield Response(uuid4().int % (2**63 - 1), now, status, body)


def _sort_key(region_code: str, run_id: int, page_token: str | None) -> tuple:
    """Return a request key that matches Spark's sort order, with the null token (first page) first."""
    return region_code, run_id, page_token is not None, page_token or ""


def _sort_keys(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return map(_sort_key, *(batch[name].to_pylist() for name in _REQUEST_KEY))


class _Shard:
    """One Parquet file of recorded responses, with an index from request key to row range."""

    def __init__(self, uri: str) -> None:
        self._system, self._path = resolve_file_system(uri)
        self._rows, end = {}, 0
        with pq.ParquetFile(self._path, filesystem=self._system) as file:
            self._metadata = file.metadata
            batches = file.iter_batches(columns=_REQUEST_KEY, use_threads=False)
            for key, attempts in groupby(
                key for batch in batches for key in _sort_keys(batch)
            ):
                start, end = end, end + sum(1 for _ in attempts)
                self._rows[key] = range(start, end)
        row_counts = (
            self._metadata.row_group(group).num_rows
            for group in range(self._metadata.num_row_groups)
        )
        self._starts = list(accumulate(row_counts, initial=0))

    def read(self, group: int) -> list[Response]:
        with pq.ParquetFile(
            self._path, metadata=self._metadata, filesystem=self._system
        ) as file:
            table = file.read_row_group(group, Response._fields, use_threads=False)
        return list(
            map(Response, *(table[name].to_pylist() for name in Response._fields))
        )

    def responses(self, key: tuple) -> Iterator[Response]:
        for row_index in self._rows.get(key, ()):
            group = bisect_right(self._starts, row_index) - 1
            yield _read_row_group(self, group)[row_index - self._starts[group]]


_load_shard = lru_cache(8)(_Shard)
_read_row_group = lru_cache(8)(_Shard.read)


@lru_cache(4)
def _read_shard_index(folder: str) -> list[tuple[tuple, str]]:
    """Return each shard's minimum request key and file name, sorted by key."""
    filesystem, index_path = resolve_file_system(f"{folder}/index")
    index_table = ds.dataset(index_path, filesystem=filesystem).to_table(
        use_threads=False
    )
    return sorted(zip(_sort_keys(index_table), index_table["file_name"].to_pylist()))


@dataclass(frozen=True)
class Recorded:
    """A service that replays logged responses.

    Responses are sorted by region and run, so one small read can serve a whole chart and the charts that
    follow it. A task that makes its requests in that order loads each shard only once.
    """

    folder: str

    @classmethod
    def of(
        cls, pages_df: DataFrame, folder: Storage, *, latest_first: bool = False
    ) -> "Recorded":
        """Write `chart_pages` rows to a new folder as indexed shards. Attempts are ordered by fetch time."""
        spark = pages_df.sparkSession
        root = folder.qualified_root()
        pages_df = pages_df.dropna(subset=["region_code", "run_id"]).select(
            *_REQUEST_KEY, *Response._fields
        )
        n_shards = max(
            math.ceil(pages_df.count() / _RESPONSES_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )
        sort_order = F.desc if latest_first else F.asc
        sorted_df = pages_df.repartitionByRange(
            n_shards, *_REQUEST_KEY
        ).sortWithinPartitions(
            *_REQUEST_KEY, sort_order("fetched_at"), sort_order("page_id")
        )
        sorted_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{root}/shards")
        shards_df = spark.read.schema(pages_df.schema).parquet(f"{root}/shards")
        index_df = shards_df.groupBy("_metadata.file_name").agg(
            F.min(F.struct(*_REQUEST_KEY)).alias("first")
        )
        index_df.select("file_name", "first.*").write.parquet(f"{root}/index")
        return cls(root)

    def __call__(
        self, run_id: int, region_code: str, page_token: str | None
    ) -> Iterator[Response]:
        if run_id is None or region_code is None:
            return
        key = _sort_key(region_code, run_id, page_token)
        index = _read_shard_index(self.folder)
        if insertion_point := bisect_right(index, key, key=itemgetter(0)):
            yield from _load_shard(
                f"{self.folder}/shards/{index[insertion_point - 1][1]}"
            ).responses(key)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_page(response: Response) -> dict | None:
    """Return the parsed body if the status is 200 and the body is a JSON object, otherwise None."""
    if response.http_status != HTTP_OK or response.body is None:
        return None
    try:
        page = json.loads(
            response.body, parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    return page if isinstance(page, dict) else None


@dataclass
class Cursor:
    """Pagination state for one chart: the next page token, `fetched` tokens and `failed` response IDs."""

    run_id: int
    region_code: str
    page_token: str | None = None
    fetched: list[str | None] = field(default_factory=list)
    failed: list[int] = field(default_factory=list)
    outcome: str | None = None

    def follow(self, service: ChartService, max_pages: int) -> Iterator[dict]:
        """Fetch up to `max_pages` pages and yield a row for each new response.

        Sets `outcome` to 'complete' if a page has no next token, 'loop' if its next token was already fetched,
        or 'waiting' if a request gets no usable response. It is None if pagination stopped only at `max_pages`.
        """
        fetched_tokens, failed_ids, self.outcome = (
            set(self.fetched),
            set(self.failed),
            None,
        )
        for _ in range(max_pages):
            request = {
                "run_id": self.run_id,
                "region_code": self.region_code,
                "page_token": self.page_token,
            }
            for response in service(*request.values()):
                page = _parse_page(response)
                row = {
                    **request,
                    **response._asdict(),
                    "page_no": len(self.fetched) + 1,
                }
                if page is not None:
                    break
                if response.page_id not in failed_ids:
                    self.failed.append(response.page_id)
                    yield row | {"is_usable": False}
            else:
                self.outcome = "waiting"
                return
            fetched_tokens.add(self.page_token)
            self.fetched.append(self.page_token)
            next_token = page.get("nextPageToken")
            self.page_token = next_token if isinstance(next_token, str) else None
            if self.page_token is None or next_token in fetched_tokens:
                self.outcome = "complete" if self.page_token is None else "loop"
            yield row | {
                "is_usable": True,
                "next_token": self.page_token,
                "chain_end": self.outcome,
            }
            if self.outcome:
                return


def to_response_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group rows from `Cursor.follow` into Arrow record batches of bounded size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 256 + len(row["body"] or "")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW_SCHEMA)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW_SCHEMA)
