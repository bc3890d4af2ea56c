"""Tests for data skipping on clustered tables, measured with the scan's row count metric."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import snapshot
from trendlake.plans.publishing import compact
from trendlake.reports.drill_downs import (
    drill_down_table,
    filter_by_date,
    filter_by_video,
    serve_drill_downs,
    write_drill_down_table,
)
from trendlake.sources.clustering import Clustering

N_ROWS = 120_000


def count_matched_and_scanned(lookup_df: DataFrame) -> tuple[int, int]:
    """Return the number of rows a lookup matches and the number it scans after data skipping."""
    n_matched = len(lookup_df.collect())
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return n_matched, scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def history(spark):
    """Return an unclustered history in which each video trends on 3 consecutive days out of 120."""
    video_index = F.col("id") % (N_ROWS // 3)
    day = F.date_add(
        F.lit("2023-11-01"),
        ((video_index + F.expr(f"id div {N_ROWS // 3}")) % 120).cast("int"),
    )
    history_df = spark.range(N_ROWS).select(
        F.md5(video_index.cast("string")).alias("video_id"),
        F.date_format(day, "yy.dd.MM").alias("trending_date"),
        F.lit("us").alias("region"),
    )
    return history_df.repartition(12).sortWithinPartitions(
        F.xxhash64("video_id", "trending_date")
    )


def test_lookup_by_date_or_video_skips_most_rows(lake, history):
    clustered_df = write_drill_down_table(
        history, drill_down_table(lake), row_group_bytes=32 << 10
    )
    n_matched, n_scanned = count_matched_and_scanned(
        filter_by_date(clustered_df, "2024-01-15")
    )
    assert n_matched == pytest.approx(N_ROWS / 120, abs=5) and n_scanned < N_ROWS * 0.03
    n_matched, n_scanned = count_matched_and_scanned(
        filter_by_video(clustered_df, "8f14e45fceea167a5a36dedd4bea2543")
    )
    assert n_matched == 3 and n_scanned < N_ROWS * 0.06


def test_compaction_clusters_rows_and_unclustered_column_needs_bloom_filter(
    lake, history
):
    def count_scanned_rows() -> list[int]:
        conditions = ("trending_date = '24.15.01'", "video_id = md5('7')")
        return [
            count_matched_and_scanned(table.read().filter(condition))[1]
            for condition in conditions
        ]

    table = lake.table("t", ["region"])
    date_clustering = Clustering(["trending_date"], row_group_bytes=32 << 10)
    table.write(history, rebalance=False)
    n_scanned_by_date, n_scanned_by_video = count_scanned_rows()
    assert n_scanned_by_date == N_ROWS and n_scanned_by_video >= N_ROWS / 4
    compact(table, clustering=date_clustering)
    n_scanned_by_date, n_scanned_by_video = count_scanned_rows()
    assert n_scanned_by_date < N_ROWS * 0.03 and n_scanned_by_video > N_ROWS * 0.9
    (report,) = compact(
        table, clustering=replace(date_clustering, filters=["video_id"])
    ).collect()
    assert max(count_scanned_rows()) < N_ROWS * 0.06 and (
        report.n_rows,
        report.files_after,
    ) == (N_ROWS, 1)


def test_lookups_reuse_materialized_table_until_rebuild(spark, inputs, lake):
    inputs.add(
        video_statistics=[snapshot("a"), snapshot("a", ""), snapshot("A", "24.15.01")]
    )
    initial_files = set(serve_drill_downs(spark, inputs.path, lake).inputFiles())
    inputs.add(video_statistics=[snapshot("a")])
    result_df = serve_drill_downs(spark, inputs.path, lake, day="2024-01-05")
    assert sorted(row.lookup for row in result_df.collect()) == [
        "day",
        "video",
        "video",
    ]
    assert set(result_df.inputFiles()) == initial_files
    assert (
        serve_drill_downs(
            spark, inputs.path, lake, "2020-01-01", "a", rebuild=True
        ).count()
        == 3
    )
