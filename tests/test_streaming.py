"""Test that streaming jobs match batch results regardless of micro-batch boundaries, input order or restarts."""

import random
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tests.building import (
    make_document_row,
    make_arrival_event_row,
    generate_edge_case_tables,
    make_page_row,
    raw_row,
    snapshot,
)
from tests.comparing import (
    assert_same_rows,
    query_duckdb_rows,
    to_local_path,
    collect_rows,
)
from trendlake.definitions import load_sql_definitions
from trendlake.jobs import JOBS
from trendlake.schemas import LANDING_COLUMNS
from trendlake.sources.lake import Lake
from trendlake.streaming import folding
from trendlake.streaming.ingest import (
    cleanse_incremental,
    normalize_on_arrival,
    stream_extract_pages,
)
from trendlake.streaming.serving import summarize_video_state, stream_latest_video_state

SQL_DEFINITIONS = load_sql_definitions()

# Streaming source tables for each job.
STREAMS = {
    "stream_extract_pages": ["chart_pages"],
    "cleanse_incremental": ["raw_statistics"],
    "normalize_on_arrival": ["arrival_events"],
    "stream_warehouse_load": ["raw_statistics"],
    "stream_daily_totals": ["video_statistics"],
    "stream_latest_video_state": ["video_statistics"],
    "stream_fetch_error_alerts": ["chart_pages"],
    "stream_notification_lag": ["landing_files", "arrival_events"],
}


def delete_last_commit(lake: Lake) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    (commits_dir,) = to_local_path(lake.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_daily_video_state_rewrites_only_partitions_with_new_data(spark, inputs, lake):
    inputs.add(
        video_statistics=[
            snapshot(views=1),
            snapshot(trending_date="24.06.01", views=2),
        ]
    )
    initial_files = stream_latest_video_state(
        spark, inputs.path, lake, period="day"
    ).inputFiles()
    inputs.add(video_statistics=[snapshot(trending_date="24.06.01", views=3)])
    state_df = stream_latest_video_state(spark, inputs.path, lake, period="day")
    assert_same_rows(
        collect_rows(state_df),
        query_duckdb_rows(SQL_DEFINITIONS["stream_latest_video_state"], inputs.path),
    )
    (unchanged_file,) = set(initial_files) & set(state_df.inputFiles())
    assert "2024-01-05" in unchanged_file


@contextmanager
def running(spark, job, *arguments) -> Iterator[tuple[StreamingQuery, Future]]:
    """Run a streaming job in the background until the block exits, yielding its query and result future."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *arguments, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active or [future.result()]
        try:
            query.processAllAvailable()
            yield query, future
        finally:
            query.stop()


def test_stream_with_trigger_interval_runs_until_stopped(spark, inputs, lake):
    inputs.add(raw_statistics=[raw_row("first")])
    with running(spark, cleanse_incremental, inputs.path, lake) as (query, future):
        inputs.add(raw_statistics=[raw_row("second")])
        query.processAllAvailable()
    assert sorted(row["video_id"] for row in collect_rows(future.result())) == [
        "first",
        "second",
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_warehouse_load", "live_warehouse"),
        ("stream_latest_video_state", "video_state"),
        ("stream_notification_lag", "notification_lags"),
    ],
)
def test_each_micro_batch_is_visible_in_catalog_while_stream_runs(
    spark, inputs, lake, name, table
):
    tables = generate_edge_case_tables(seed=4)
    stream_sources = {source: tables.pop(source) for source in STREAMS[name]}
    inputs.add(
        **tables, **{source: rows[::2] for source, rows in stream_sources.items()}
    )
    with running(spark, JOBS[name], inputs.path, lake) as (query, _):
        assert not spark.table(lake.name(table)).isEmpty()
        inputs.add(**{source: rows[1::2] for source, rows in stream_sources.items()})
        # Wait twice: the first call may return after a trigger that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        actual_df, expected = spark.table(lake.name(table)), query_duckdb_rows(
            SQL_DEFINITIONS[name], inputs.path
        )
        actual_df = (
            summarize_video_state(actual_df) if table == "video_state" else actual_df
        )
        assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)
        assert not spark.table(lake.name(f"{table}_deltas")).isEmpty()


def test_micro_batches_are_visible_immediately_and_compacted_by_count_or_age(
    spark, lake, monkeypatch
):
    schema = StructType.fromDDL("key string, n int")
    live_table = folding.FoldedTable.of(
        lake.table("t", schema=schema), ["key"], {"n": "max(n)"}
    )

    def add_batch(batch_id: int) -> tuple[int, int]:
        live_table.add(
            spark.createDataFrame([("a", batch_id), ("a", -1)], schema), str(batch_id)
        )
        return spark.table(lake.name("t")).first().n, live_table.table.read().first().n

    monkeypatch.setattr(folding, "FOLD_EVERY", 3)
    assert [add_batch(batch_id) for batch_id in range(5)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 3),
    ]
    monkeypatch.setattr(folding, "FOLD_AFTER_SECONDS", 0)
    assert add_batch(5) == (5, 5) and live_table.deltas.load_ids() == []


def test_incremental_cleanse_skips_processed_files(spark, inputs, lake):
    cleanse_incremental(spark, inputs.add(raw_statistics=[raw_row("first")]), lake)
    (first_file,) = to_local_path(inputs.path).glob("*/*.parquet")
    # Corrupt the file so that the job fails if it is read again.
    first_file.write_text("not parquet")
    cleansed_df = cleanse_incremental(
        spark, inputs.add(raw_statistics=[raw_row("second")]), lake
    )
    assert sorted(row["video_id"] for row in collect_rows(cleansed_df)) == [
        "first",
        "second",
    ]


def test_streaming_extraction_writes_all_landing_columns_and_reports_failures(
    spark, inputs, lake
):
    valid_body = {"items": [{"id": "a", "statistics": {}}]}
    pages = [
        make_page_row(1, valid_body),
        make_page_row(2, "{"),
        make_page_row(3, None, http_status=429),
    ]
    stream_extract_pages(spark, inputs.add(chart_pages=pages), lake)
    (file,) = to_local_path(lake.table("streamed_landing").path).glob(
        "region=us/*/*.csv"
    )
    assert file.read_text().splitlines()[0] == ",".join(
        ["page_id", "item_no", *LANDING_COLUMNS]
    )
    problems_df = spark.table(lake.name("streamed_extraction_problems"))
    assert {row["page_id"]: row["problem"] for row in collect_rows(problems_df)} == {
        2: "unreadable_body",
        3: "failed_response",
    }


def test_normalize_on_arrival_reports_invalid_input_and_handles_late_documents(
    spark, inputs, lake
):
    inputs.add(
        dimension_docs=[
            make_document_row("cut", "{"),
            make_document_row("unannounced", {"items": [{"id": 0}]}),
        ],
        arrival_events=[
            make_arrival_event_row(1, "cut", "late"),
            make_arrival_event_row(2, "cut", bucket=None),
        ],
    )
    assert normalize_on_arrival(spark, inputs.path, lake).isEmpty()
    inputs.add(
        dimension_docs=[make_document_row("late", {"items": [{"id": 1}]})],
        arrival_events=[make_arrival_event_row(3, "cut", "late")],
    )
    assert [
        row["id"]
        for row in collect_rows(normalize_on_arrival(spark, inputs.path, lake))
    ] == ["1"]
    invalid_documents_df = spark.table(lake.name("announced_document_problems"))
    assert [row["object_key"] for row in collect_rows(invalid_documents_df)] == ["cut"]
    assert [
        row["message_id"]
        for row in collect_rows(spark.table(lake.name("message_problems")))
    ] == [2]


def test_redelivered_events_are_deduplicated_in_rocksdb_without_rereading_documents(
    spark, inputs, lake, reopen
):
    inputs.add(
        dimension_docs=[make_document_row("a", {"items": [{"id": 1}]})],
        arrival_events=[make_arrival_event_row(1, "a")],
    )
    normalize_on_arrival(spark, inputs.path, lake)
    # Corrupt the file so that the job fails if it looks up the document again.
    next(to_local_path(inputs.path).glob("dimension_docs.parquet/*")).write_text(
        "not parquet"
    )
    inputs.add(
        arrival_events=[make_arrival_event_row(1, "a"), make_arrival_event_row(2, "a")]
    )
    with running(spark, normalize_on_arrival, inputs.path, reopen(lake)) as (
        query,
        future,
    ):
        (state_operator,) = next(
            progress for progress in query.recentProgress if progress.numInputRows
        ).stateOperators
    assert (
        state_operator.customMetrics["numDroppedDuplicateRows"]
        == state_operator.customMetrics["rocksdbGetCount"]
        == 2
    )
    assert future.result().count() == 1
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
