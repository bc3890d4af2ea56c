"""The `chart_service` streaming data source, which uses page tokens as offsets and fetches charts in parallel.

A token is known only after the previous page has been fetched, which happens on the executors. An offset
therefore holds the cursors that its micro-batch starts from. Each task fetches a subset of one region's charts
and saves its progress to a state file. The next offset combines those state files with newly scheduled runs.

A chart whose request fails keeps its token and is retried in later micro-batches, up to the retry limit.
A micro-batch must be computed only once, so persist it before using it. Its pages are requested again
only if it is interrupted before being persisted.
"""

import base64
import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from trendlake.session import register_source
from trendlake.sources.chart_service import (
    RESPONSE_SCHEMA,
    ChartService,
    Cursor,
    to_response_batches,
)
from trendlake.sources.executor_files import resolve_file_system, replacing
from trendlake.sources.storage import Storage

_SCHEDULE_SCHEMA = pa.schema({"run_id": pa.int64(), "region_code": pa.string()})
_LAST_OFFSET = "offset"


@dataclass
class _ChartPartition(InputPartition):
    """One task's charts in a micro-batch, each with its `cursor` and its retry count (`n_waits`) for that token."""

    batch: int
    number: int
    charts: list[dict]


def _partition_charts(charts: list[dict], n_tasks: int) -> list[list[dict]]:
    """Split each region's charts into chunks of runs, so that a skewed region does not delay the micro-batch."""
    by_region = {}
    size = math.ceil(len(charts) / n_tasks)
    for chart in charts:
        by_region.setdefault(chart["cursor"]["region_code"], []).append(chart)
    chunks = (
        group[start : start + size]
        for group in by_region.values()
        for start in range(0, len(group), size)
    )
    return sorted(chunks, key=len, reverse=True)


class ChartReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._service = cloudpickle.loads(base64.b64decode(options["service"]))
        self._schedule = options["schedule"]
        self._notes = options["notes"]
        self._max_runs, self._max_pages, self._max_waits, self._n_tasks = (
            int(options[name]) for name in ("maxRuns", "maxPages", "maxWaits", "tasks")
        )

    def _note(self, name: str | int) -> dict | None:
        filesystem, root = resolve_file_system(self._notes)
        try:
            with filesystem.open_input_stream(f"{root}/{name}.json") as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return None

    def _leave_note(self, name: str | int, state: dict) -> None:
        filesystem, root = resolve_file_system(self._notes)
        with replacing(filesystem, f"{root}/{name}.json", root) as file:
            file.write(json.dumps(state).encode())

    def _next_charts(self, last_run: int | None) -> list[tuple[int, str]]:
        filesystem, root = resolve_file_system(self._schedule)
        schedule = ds.dataset(root, _SCHEDULE_SCHEMA, filesystem=filesystem)
        is_new = None if last_run is None else ds.field("run_id") > last_run
        run_ids = np.empty(0, np.int64)
        for batch in schedule.to_batches(columns=["run_id"], filter=is_new):
            run_ids = np.union1d(run_ids, batch["run_id"].to_numpy())[: self._max_runs]
        charts = schedule.to_table(
            filter=ds.field("run_id").isin(pa.array(run_ids, pa.int64()))
        )
        return sorted(set(zip(*charts.to_pydict().values())))

    def initialOffset(self) -> dict:
        return {"batch": 0, "last_run": None, "regions": []}

    def latestOffset(self) -> dict:
        previous = self._note(_LAST_OFFSET) or self.initialOffset()
        task_states = [self._note(index) for index in range(len(previous["regions"]))]
        if not all(
            state and state["batch"] == previous["batch"] for state in task_states
        ):
            return previous
        new_charts = self._next_charts(previous["last_run"])
        charts = [chart for state in task_states for chart in state["charts"]]
        charts += [
            {"cursor": vars(Cursor(*chart)), "n_waits": 0} for chart in new_charts
        ]
        if not charts:
            return previous
        last_run = new_charts[-1][0] if new_charts else previous["last_run"]
        offset = {
            "batch": previous["batch"] + 1,
            "last_run": last_run,
            "regions": _partition_charts(charts, self._n_tasks),
        }
        self._leave_note(_LAST_OFFSET, offset)
        return offset

    def partitions(self, start: dict, end: dict) -> list[_ChartPartition]:
        return [
            _ChartPartition(end["batch"], index, charts)
            for index, charts in enumerate(end["regions"])
        ]

    def _responses(self, partition: _ChartPartition) -> Iterator[dict]:
        pending_charts = []
        for chart in partition.charts:
            cursor = Cursor(**chart["cursor"])
            n_fetched_before = len(cursor.fetched)
            yield from cursor.follow(self._service, self._max_pages)
            n_retries = (
                chart["n_waits"] if len(cursor.fetched) == n_fetched_before else 0
            ) + bool(cursor.outcome)
            if cursor.outcome in (None, "waiting") and n_retries <= self._max_waits:
                pending_charts.append({"cursor": vars(cursor), "n_waits": n_retries})
        self._leave_note(
            partition.number, {"batch": partition.batch, "charts": pending_charts}
        )

    def read(self, partition: _ChartPartition | None) -> Iterator[pa.RecordBatch]:
        return to_response_batches(self._responses(partition) if partition else ())


class ChartSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "chart_service"

    def schema(self) -> StructType:
        return RESPONSE_SCHEMA

    def streamReader(self, schema: StructType) -> ChartReader:
        return ChartReader(self.options)


def stream_responses(
    spark: SparkSession,
    service: ChartService,
    schedule: str,
    notes: str,
    *,
    max_runs: int = 1_000,
    max_pages: int = 1_000,
    max_waits: int = 2,
) -> DataFrame:
    """Return a streaming DataFrame of the responses for all scheduled charts.

    `schedule` is a directory of Parquet files with `run_id` and `region_code`; runs with higher IDs can be
    appended to it. `notes` is this stream's dedicated state directory and must be retained as long as its
    checkpoint. A micro-batch starts at most `max_runs` runs and fetches at most `max_pages` pages per chart,
    deferring the rest to the next one. A failed request is retried in up to `max_waits` later micro-batches.
    """
    register_source(spark, ChartSource)
    reader = spark.readStream.format(ChartSource.name()).options(
        service=base64.b64encode(cloudpickle.dumps(service)).decode(),
        schedule=Storage(spark, schedule).qualified_root(),
        notes=Storage(spark, notes).qualified_root(),
        tasks=spark.sparkContext.defaultParallelism,
    )
    return reader.options(
        maxRuns=max_runs, maxPages=max_pages, maxWaits=max_waits
    ).load()
