"""Tests for batch and streaming chart fetching, using a fake service and synthetic pages."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import NOON, make_page_row
from tests.comparing import to_local_path
from tests.stopping import stopping_at
from tests.test_landing import split
from tests.test_streaming import delete_last_commit
from trendlake.plans import fetching
from trendlake.plans.fetching import fetch_and_land, fetch_and_land_charts
from trendlake.sources import chart_service
from trendlake.sources.chart_service import Cursor, Recorded, Response, RetryingService
from trendlake.sources.inputs import read_input
from trendlake.sources.storage import Storage
from trendlake.streaming.polling import poll_charts

CHARTS_SCHEMA = "run_id bigint, region_code string"


class FakeChartService:
    """Fake API that logs requests and simulates rate limits. US has four pages; CA has two and then loops."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder

    def limited(self, **failures_by_token: int) -> RetryingService:
        """Return a service that responds with HTTP 429 to the first N requests for each given page token."""
        log_path = self._folder / "requests"
        next_tokens = {
            "US": {None: "a", "a": "b", "b": "c", "c": None},
            "CA": {None: "x", "x": "x"},
        }

        def fetch(region: str, token: str | None) -> tuple[int, str]:
            with log_path.open("a") as file:
                file.write(f"{region}:{token or ''}\n")
            if log_path.read_text().split().count(
                f"{region}:{token}"
            ) <= failures_by_token.get(token, -1):
                return 429, "slow down"
            items = [{"id": f"{token}", "statistics": {}}] * (region == "US")
            return 200, json.dumps(
                {"nextPageToken": next_tokens[region][token], "items": items}
            )

        return RetryingService(fetch, n_attempts=1)

    def requests(self) -> Counter:
        return Counter((self._folder / "requests").read_text().split())


EXPECTED_REQUEST_COUNTS = Counter("US: US:a US:b US:c CA: CA:x".split())


@pytest.fixture
def service(tmp_path):
    return FakeChartService(tmp_path)


def list_landed_files(lake) -> dict[str, Path]:
    return {
        file.parent.name: file
        for file in to_local_path(lake.root).glob("fetched/landing_files/*/*")
    }


def test_fetch_resumes_after_crash_and_rate_limit_and_lands_each_chart_once(
    spark, lake, reopen, service
):
    charts_df = spark.createDataFrame([(1, "US"), (1, "CA")], CHARTS_SCHEMA)
    limited_service = service.limited(c=1)
    with stopping_at(fetching, "next_load_id", after_calls=1):
        fetch_and_land(charts_df, limited_service, lake, pages_per_pass=2)
    lake = reopen(lake)
    loop_row = (1, "CA", "loop", None, 2, 0, 0, 0)
    waiting_row = (1, "US", "waiting", "c", 3, 1, None, None)
    assert sorted(fetch_and_land(charts_df, limited_service, lake).collect()) == [
        loop_row,
        waiting_row,
    ]
    (header_only_file,) = list_landed_files(lake).values()
    original_mtime = header_only_file.stat().st_mtime_ns

    complete_row = (1, "US", "complete", None, 4, 1, 4, 4)
    assert sorted(fetch_and_land(charts_df, limited_service, lake).collect()) == [
        loop_row,
        complete_row,
    ]
    assert service.requests() == EXPECTED_REQUEST_COUNTS + Counter(["US:c"])
    assert len(split(list_landed_files(lake)["region=us"].read_text())[1]) == 4
    assert header_only_file.stat().st_mtime_ns == original_mtime


def test_late_arriving_responses_complete_waiting_chart(spark, inputs, lake):
    first_page = make_page_row(
        1, {"nextPageToken": "", "items": [{"id": 1, "statistics": {}}]}
    )
    inputs.add(
        chart_pages=[first_page, make_page_row(2, None, page_token="", http_status=429)]
    )
    waiting_rows = fetch_and_land_charts(spark, inputs.path, lake, ["US"]).collect()
    assert waiting_rows == [(1, "US", "waiting", "", 1, 1, None, None)]
    late_fields = {"page_token": "", "fetched_at": NOON + timedelta(1)}
    inputs.add(
        chart_pages=[
            make_page_row(3, "{", **late_fields),
            make_page_row(4, {}, **late_fields),
            make_page_row(5, "{", **late_fields),
        ]
    )
    complete_rows = fetch_and_land_charts(spark, inputs.path, lake, ["US"]).collect()
    assert complete_rows == [(1, "US", "complete", None, 2, 2, 1, 1)]


def test_stream_checkpoints_page_tokens_as_offsets_and_never_refetches_pages(
    spark, lake, reopen, service
):
    charts_df = spark.createDataFrame([(1, "US"), (1, "CA")], CHARTS_SCHEMA)
    limited_service = service.limited(b=2)
    poll_charts(charts_df, limited_service, lake)
    assert service.requests() == EXPECTED_REQUEST_COUNTS + Counter(["US:b"] * 2)
    offset_files = sorted(
        to_local_path(lake.checkpoint("poll_charts")).glob("offsets/[0-9]*")
    )
    regions_by_batch = [
        json.loads(file.read_text().splitlines()[-1])["regions"]
        for file in offset_files
    ]
    tokens = [
        [chart["cursor"]["page_token"] for (chart,) in batch]
        for batch in regions_by_batch
    ]
    assert tokens == [[None, None], ["b"], ["b"]]

    delete_last_commit(lake)
    log_df = poll_charts(
        charts_df.withColumn("run_id", F.col("run_id") + 1),
        limited_service,
        reopen(lake),
        max_pages=3,
    )
    assert (
        service.requests()
        == EXPECTED_REQUEST_COUNTS + EXPECTED_REQUEST_COUNTS + Counter(["US:b"] * 2)
    )
    assert (
        log_df.filter("is_usable").count()
        == 2 * EXPECTED_REQUEST_COUNTS.total()
        == log_df.count() - 2
    )


def test_stream_skips_request_after_max_retries_and_continues_other_runs(
    spark, lake, service
):
    charts_df = spark.createDataFrame([(1, "US"), (2, "CA")], CHARTS_SCHEMA)
    poll_charts(charts_df, service.limited(a=99), lake, max_runs=1, max_waits=1)
    assert service.requests() == Counter("US: US:a US:a CA: CA:x".split())


def test_stream_distributes_single_region_charts_evenly_across_cores(
    spark, lake, service
):
    n_cores = spark.sparkContext.defaultParallelism
    charts_df = spark.createDataFrame(
        [(run_id, "CA") for run_id in range(3 * n_cores)], CHARTS_SCHEMA
    )
    log_df = poll_charts(charts_df, service.limited(), lake)
    charts_per_task_df = log_df.groupBy("_metadata.file_name").agg(
        F.count_distinct("run_id")
    )
    assert [n_charts for _, n_charts in charts_per_task_df.collect()] == [3] * n_cores
    assert service.requests() == {"CA:": 3 * n_cores, "CA:x": 3 * n_cores}


@pytest.mark.parametrize("latest_first", [False, True])
def test_recorded_service_replays_responses_from_cached_row_groups(
    spark, inputs, tmp_path, latest_first
):
    tokens = [None, "", "a", "\uffff", "\U0001f600"]
    requests = [
        (run_id, region, token)
        for region in ("CA", "US")
        for run_id in range(-5, 55)
        for token in tokens
    ]
    pages = [
        make_page_row(2 * index + attempt, f"{index}/{attempt} " * 1_000)
        | dict(zip(("run_id", "region_code", "page_token"), request))
        for index, request in enumerate(requests)
        for attempt in range(2)
    ]
    pages_df = read_input(spark, inputs.add(chart_pages=pages), "chart_pages")
    recorded_service = Recorded.of(
        pages_df, Storage(spark, tmp_path / "recording"), latest_first=latest_first
    )
    chart_service._read_row_group.cache_clear()
    for index, request in enumerate(requests):
        expected = [
            (row["page_id"], row["body"]) for row in pages[2 * index : 2 * index + 2]
        ]
        actual = [
            (response.page_id, response.body) for response in recorded_service(*request)
        ]
        assert actual == sorted(expected, reverse=latest_first)
    assert chart_service._read_row_group.cache_info().misses < len(requests) / 4
    for unknown_request in [
        (1, "AA", None),
        (1, "CA", "b"),
        (55, "US", None),
        (None, "US", None),
        (1, None, None),
    ]:
        assert list(recorded_service(*unknown_request)) == []


@pytest.mark.parametrize(
    "body", [None, "", "[]", "{} {}", '{"a": NaN}', "[" * 100_000], ids=range(6)
)
def test_page_is_unusable_unless_body_is_single_json_object(body):
    cursor = Cursor(1, "US")
    (row,) = cursor.follow(lambda *_: [Response(1, NOON, 200, body)], 9)
    assert not row["is_usable"] and cursor.outcome == "waiting"


def test_service_retries_with_backoff_until_success(monkeypatch):
    delays = []
    responses = iter([(429, None), (500, None), (200, "{}")])
    monkeypatch.setattr("time.sleep", delays.append)
    rows = list(
        Cursor(1, "US").follow(
            RetryingService(lambda *_: next(responses), n_attempts=9), 9
        )
    )
    assert [row.get("chain_end") for row in rows] == [
        None,
        None,
        "complete",
    ] and delays == [1, 2]
