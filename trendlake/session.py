"""SparkSession setup and helpers for jobs that run multiple Spark actions."""

import io
import json
import os
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trendlake.functions.columns import column
from trendlake.sources.storage import UniqueFolder, Storage

# Prevents concurrent threads from restoring each other's temporary config values.
_SETTINGS_LOCK = threading.RLock()

_PACKAGE = Path(__file__).resolve().parent
_SHIPPED_SESSIONS = WeakSet()
_SHIP_LOCK = threading.Lock()

_TEMP_MATERIALIZATIONS: ContextVar[list | None] = ContextVar(
    "temporary steps", default=None
)


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Return a session with defaults tuned for the jobs, overridden by `settings`."""
    builder = SparkSession.builder.appName("trendlake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **settings,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
    return sc.getCheckpointDir()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library so executors can import it without having it installed."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc in _SHIPPED_SESSIONS or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for file in _PACKAGE.rglob("*.py"):
                archive.write(file, file.relative_to(_PACKAGE.parent))
        storage = Storage(spark, get_checkpoint_dir(spark))
        zip_name = f"trendlake-{uuid4().hex}.zip"
        storage.write_bytes(zip_name, zip_buffer.getvalue())
        sc.addPyFile(f"{storage.qualified_root()}/{zip_name}")
        _SHIPPED_SESSIONS.add(sc)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register one of this library's Python data sources under its format name."""
    ship_library(spark)
    # The process that computes stream offsets runs on the driver but does not receive addPyFile files.
    with _SHIP_LOCK:
        sc = spark.sparkContext
        original_env = sc.environment
        paths = filter(None, [original_env.get("PYTHONPATH"), str(_PACKAGE.parent)])
        sc.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
        try:
            spark.dataSource.register(source)
        finally:
            sc.environment = original_env
    # Spark resolves Python data sources through the thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


class Steps:
    """Tracks materialized intermediate results so they can be deleted when no longer needed.

    As a context manager, it deletes them all on exit, so DataFrames that still depend on them must
    not be evaluated outside the block.
    """

    def __init__(self) -> None:
        self._folders: list[UniqueFolder] = []
        if (tracked_steps := _TEMP_MATERIALIZATIONS.get()) is not None:
            tracked_steps.append(self)

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def clear(self) -> None:
        self._keep_last(0)

    def new_folder(self, spark: SparkSession) -> UniqueFolder:
        """Allocate a folder under the checkpoint directory for one intermediate result."""
        self._folders.append(
            UniqueFolder(spark, f"{get_checkpoint_dir(spark)}/trendlake_steps")
        )
        return self._folders[-1]

    def store(
        self, df: DataFrame, read_by: SparkSession | None = None, **write_options: str
    ) -> DataFrame:
        """Write `df` to Parquet under the checkpoint directory and read it back.

        A micro-batch is bound to a session with its stream's config. Pass `read_by` to use another session.
        """
        path = self.new_folder(df.sparkSession).path
        df.write.options(**write_options).parquet(path)
        return (read_by or df.sparkSession).read.schema(df.schema).parquet(path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete earlier results, so a loop stores at most two iterations."""
        materialized_df = self.store(df)
        self._keep_last(1)
        return materialized_df

    def _keep_last(self, n_steps: int) -> None:
        while len(self._folders) > n_steps:
            self._folders.pop(0).remove()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete all intermediate results materialized inside the block on exit.

    A function that returns a DataFrame cannot know when its intermediate results are safe to delete.
    The caller can clean them up once it has written that DataFrame elsewhere.
    """
    token = _TEMP_MATERIALIZATIONS.set(tracked_steps := [])
    try:
        yield
    finally:
        _TEMP_MATERIALIZATIONS.reset(token)
        for steps in tracked_steps:
            steps.clear()


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write `df` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins broadcast the result if and only if it is small.
    """
    return Steps().store(df, **write_options)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list:
    """Collect metadata such as column names or partitions, raising if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def _variable_width_sizes(value: Column, data_type: DataType) -> list[Column]:
    """Return the approximate size in bytes of each variable-width field in `value`."""
    if isinstance(data_type, StructType):
        return [
            size
            for field in data_type
            for size in _variable_width_sizes(value[field.name], field.dataType)
        ]
    if isinstance(data_type, (ArrayType, MapType)):
        return [F.octet_length(value.cast("string"))]
    return (
        [F.octet_length(value)]
        if isinstance(data_type, (StringType, BinaryType))
        else []
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes in a task or shuffle, regardless of file compression."""
    sizes = (
        size
        for field in schema
        for size in _variable_width_sizes(column(field.name), field.dataType)
    )
    non_null_sizes = F.array_compact(F.array(F.lit(8 * len(schema)), *sizes))
    return F.aggregate(
        non_null_sizes, F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = 1_000_000, max_bytes: int = 64 << 20
) -> DataFrame:
    """Add a broadcast hint if the row count and total size of variable-width data are within limits.

    Otherwise return the DataFrame unchanged, leaving joins to shuffle it.
    """
    sizes = (
        size
        for field in materialized_df.schema
        for size in _variable_width_sizes(column(field.name), field.dataType)
    )
    n_rows, *field_bytes = materialized_df.agg(F.count("*"), *map(F.sum, sizes)).first()
    is_small = n_rows <= max_rows and sum(filter(None, field_bytes)) <= max_bytes
    return F.broadcast(materialized_df) if is_small else materialized_df


def create_literal_df(spark: SparkSession, rows: Sequence[dict], ddl: str) -> DataFrame:
    """Create a DataFrame from a few metadata rows without starting Python workers."""
    values = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` would leave at least half the cores idle.

    Intended for rows that cost far more to parse than to shuffle. A scan that already has enough
    partitions is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results, propagating any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Keep the block short, as it holds a lock."""
    with _SETTINGS_LOCK:
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
