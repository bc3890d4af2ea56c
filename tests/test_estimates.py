"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.building import InputTables, format_chart_date, snapshot
from tests.comparing import query_duckdb_rows, collect_rows
from trendlake.definitions import load_shared_relation
from trendlake.reports import estimates
from trendlake.session import session_setting
from trendlake.sources.inputs import read_input


@pytest.fixture(scope="module", params=["sample", "odd", "wide"])
def history(request, sample_data, odd_data, tmp_path_factory):
    """Return a data directory and its history rows. In 'wide', video and tag cardinality exceeds sketch capacity."""
    if request.param == "wide":
        rng = random.Random(10)
        rows = [
            snapshot(
                f"v{rng.randrange(90_000)}",
                format_chart_date(
                    date(2024, 1, 1) + timedelta(rng.choice([0, 3, 7, 27, 28]))
                ),
                channel_title=f"c{i // 2}",
                views=int(rng.lognormvariate(12, 3)),
                tags=f"rare{i}|t{int(rng.paretovariate(0.7))}|edge{i % 50}|low{i % 67}",
            )
            for i in range(120_000)
        ]
        input_tables = InputTables(tmp_path_factory.mktemp("wide"))
        for offset in range(4):
            data_dir = input_tables.add(video_statistics=rows[offset::4])
    else:
        data_dir = sample_data("sf0.01") if request.param == "sample" else odd_data
    return data_dir, query_duckdb_rows(load_shared_relation("history"), data_dir)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_within_tolerance(estimate: int, values) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_distinct_videos_and_channels(spark, history):
    data_dir, rows = history
    dated_rows = (row for row in rows if row["snapshot_date"])
    rows_by_month = group_rows(
        dated_rows, lambda row: (row["region"], row["snapshot_date"].replace(day=1))
    )
    result = collect_rows(estimates.approx_distinct_videos(spark, data_dir))
    assert sorted((row["region"], row["month_start"]) for row in result) == sorted(
        rows_by_month
    )
    for row in result:
        month_rows = rows_by_month[row["region"], row["month_start"]]
        assert row["n_rows"] == len(month_rows)
        assert_within_tolerance(
            row["est_videos"], (entry["video_id"] for entry in month_rows)
        )
        assert_within_tolerance(
            row["est_channels"], (entry["channel_title"] for entry in month_rows)
        )


def test_rolling_reach_uses_bounded_size_sketches(spark, history, lake):
    data_dir, rows = history
    valid_rows = (
        row for row in rows if row["snapshot_date"] and row["video_id"] is not None
    )
    rows_by_day = dict(
        group_rows(valid_rows, lambda row: (row["region"], row["snapshot_date"]))
    )
    result = collect_rows(estimates.approx_rolling_reach(spark, data_dir, lake))
    assert sorted((row["region"], row["snapshot_date"]) for row in result) == sorted(
        rows_by_day
    )
    for row in result:
        window = [
            rows_by_day.get((row["region"], row["snapshot_date"] - timedelta(n)), [])
            for n in range(28)
        ]
        assert row["n_days_28d"] == sum(map(bool, window))
        assert_within_tolerance(
            row["est_videos_7d"],
            (entry["video_id"] for day in window[:7] for entry in day),
        )
        assert_within_tolerance(
            row["est_videos_28d"],
            (entry["video_id"] for day in window for entry in day),
        )
    assert (
        max(
            len(row["videos"])
            for row in collect_rows(lake.table("daily_video_sketches").read())
        )
        < 17_000
    )


def test_view_quantiles(spark, history):
    data_dir, rows = history
    rows_with_views = (row for row in rows if row["views"] is not None)
    groups = group_rows(
        rows_with_views, lambda row: (row["region"], row["category_id"])
    )
    result = collect_rows(estimates.approx_view_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        views = sorted(
            entry["views"] for entry in groups[row["region"], row["category_id"]]
        )
        assert (row["n_rows"], row["min_views"], row["max_views"]) == (
            len(views),
            views[0],
            views[-1],
        )
        for quantile in (0.5, 0.9, 0.99):
            estimate = row[f"p{quantile * 100:.0f}_views"]
            assert estimate in views
            assert bisect_left(views, estimate) <= (quantile + 0.01) * len(views)
            assert bisect_right(views, estimate) >= (quantile - 0.01) * len(views)


@pytest.mark.parametrize("tolerance", [0.005, 1e-7])
def test_frequent_tags(spark, history, tolerance):
    data_dir, rows = history
    tag_rows = query_duckdb_rows(
        f"SELECT tag FROM ({load_shared_relation('tagged')})", data_dir
    )
    exact_counts = Counter(row["tag"] for row in tag_rows)
    statistics_df = read_input(spark, data_dir, "video_statistics")
    result = collect_rows(estimates.find_frequent_tags(statistics_df, 0.02, tolerance))
    assert {tag for tag, n in exact_counts.items() if n >= 0.02 * len(rows)} <= {
        row["tag"] for row in result
    }
    for row in result:
        assert row["total_rows"] == len(rows)
        assert exact_counts[row["tag"]] >= (0.02 - tolerance) * len(rows)
        assert abs(row["est_rows"] - exact_counts[row["tag"]]) <= tolerance * len(rows)


@pytest.mark.parametrize(("tags", "expected"), [("a|A", [("a", 1, 1)]), ("[none]", [])])
def test_frequent_tags_with_empty_partitions(spark, inputs, tags, expected):
    inputs.add(video_statistics=[snapshot(tags=tags)])
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert estimates.approx_frequent_tags(spark, inputs.path).collect() == expected


def test_frequent_tags_with_many_shards(spark, history, monkeypatch):
    monkeypatch.setattr(estimates, "_ITEMS_PER_SHARD", 256)
    test_frequent_tags(spark, history, 0.005)


def test_view_quantiles_preserve_values_beyond_double_precision(spark, inputs):
    inputs.add(video_statistics=[snapshot(views=2**53 + 1)])
    assert (
        estimates.approx_view_quantiles(spark, inputs.path).first()[-5:]
        == (2**53 + 1,) * 5
    )
