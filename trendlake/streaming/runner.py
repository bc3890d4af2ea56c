"""Helpers for starting streaming queries and running them to completion.

By default, a query processes all input available since its checkpoint and then returns. Given a trigger
interval `every`, such as '5 minutes', it polls for new input at that interval until it is stopped.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlake.session import session_setting, temporary_steps
from trendlake.sources.ledger import format_load_id
from trendlake.sources.table import Table

# Aggregation state is one row per region and day or hour, and input is partially aggregated in each
# task. A few partitions are enough at any scale, and each one writes extra files in every micro-batch.
STATE_PARTITIONS = 4

# Keep state that grows with the input on executor disk, and upload only the changelog for each micro-batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], object]


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    conf: Mapping,
) -> StreamingQuery:
    """Start a query. It copies the session configuration, so `conf` only needs to be set during startup."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as stack:
        for key, value in conf.items():
            stack.enter_context(session_setting(spark, key, value))
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _foreach_batch_writer(df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            handler(batch_df, format_load_id(batch_id))

    return df.writeStream.foreachBatch(process_batch)


def run_batches(
    df: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> None:
    """Call `handler` with each micro-batch and its `load_id`.

    Offsets are committed after the handler returns. An interrupted batch is replayed with the same
    rows and ID, so `handler` must be idempotent.
    """
    _start(
        df.sparkSession, _foreach_batch_writer(df, handler), checkpoint, every, {}
    ).awaitTermination()


def run_deduplicated_batches(
    df: DataFrame,
    key: str,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Like `run_batches`, but deduplicate on `key` across the entire history of the stream.

    Keys are kept in RocksDB state, so each micro-batch looks up only its own. The number of state partitions
    is fixed to the default parallelism at the first start. `handler` must consume its entire batch.
    """
    spark = df.sparkSession
    writer = _foreach_batch_writer(df.dropDuplicates([key]), handler)
    conf = _ROCKSDB_STATE_CONF | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    _start(spark, writer, checkpoint, every, conf).awaitTermination()


def run_until_drained(
    df: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> None:
    """Like `run_batches`, for sources that must process a micro-batch to discover whether more data is available."""
    query = _start(
        df.sparkSession,
        _foreach_batch_writer(df, handler),
        checkpoint,
        every or "0 seconds",
        {},
    )
    if every:
        query.awaitTermination()
        return
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_aggregation_upsert(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Upsert the results of a streaming aggregation over `keys` into a small table.

    Each micro-batch emits the current totals of the groups that changed, so the write is
    idempotent. There is no watermark, so late data is never dropped.
    """
    writer = aggregated_df.writeStream.foreachBatch(
        lambda updates_df, _: table.upsert(updates_df, keys)
    )
    conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    _start(
        table.spark, writer.outputMode("update"), checkpoint, every, conf
    ).awaitTermination()
