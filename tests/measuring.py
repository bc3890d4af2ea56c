"""Helpers for measuring how many rows tasks read, using Spark's task metrics."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _task_metrics(spark: SparkSession, action: Callable[[], object]) -> Iterator:
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        tasks = scala_context.statusStore().taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics()
            if metrics.isDefined():
                yield metrics.get()


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the maximum number of shuffle rows read by a single task."""
    return max(
        (
            metrics.shuffleReadMetrics().recordsRead()
            for metrics in _task_metrics(spark, action)
        ),
        default=0,
    )


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its tasks read from files."""
    return sum(
        metrics.inputMetrics().recordsRead() for metrics in _task_metrics(spark, action)
    )
