"""Tests that incremental loads read only new input files. All files, including corrupt ones, are synthetic."""

import os
from pathlib import Path

from tests.building import (
    NOON,
    csv_text,
    make_document_row,
    make_landing_file_row,
    make_page_row,
)
from tests.test_landing import write_files
from trendlake.plans.control_totals import load_with_control_totals
from trendlake.plans.run_files import land_run_files
from trendlake.plans.schedule import scheduled_warehouse_loads
from trendlake.plans.warehouse import pages_to_warehouse
from trendlake.sources.bookmarks import unread_input
from trendlake.sources.inputs import read_input
from trendlake.sources.ledger import Ledger

CATEGORY_DOCUMENT = make_document_row(
    "categories/a", {"items": [{"id": 1, "snippet": {"title": "one"}}]}
)


def make_chart_page(page_id: int) -> dict:
    return make_page_row(
        page_id,
        {
            "items": [
                {"id": f"v{page_id}", "snippet": {"categoryId": 1}, "statistics": {}}
            ]
        },
    )


def corrupt_files(data_dir: str, pattern: str) -> None:
    """Zero-fill files, preserving size and timestamps so that only a job that reads them is affected."""
    for file in Path(data_dir).glob(pattern):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_warehouse_load_skips_processed_files_and_duplicate_pages(
    spark, inputs, lake, reopen
):
    pages_to_warehouse(
        spark,
        inputs.add(
            chart_pages=[make_chart_page(1)], dimension_docs=[CATEGORY_DOCUMENT]
        ),
        lake,
    )
    corrupt_files(inputs.path, "*/*.parquet")
    loaded_df = pages_to_warehouse(
        spark,
        inputs.add(chart_pages=[make_chart_page(1), make_chart_page(2)]),
        reopen(lake),
        "second",
    )
    assert sorted(loaded_df.select("video_id", "category_title").collect()) == [
        ("v1", "one"),
        ("v2", "one"),
    ]


def test_scheduled_load_skips_processed_files(spark, inputs, lake):
    scheduled_warehouse_loads(
        spark,
        inputs.add(
            chart_pages=[make_chart_page(1)], dimension_docs=[CATEGORY_DOCUMENT]
        ),
        lake,
        [],
    )
    corrupt_files(inputs.path, "*/*.parquet")
    loaded_df = scheduled_warehouse_loads(
        spark, inputs.add(chart_pages=[make_chart_page(2)]), lake, []
    )
    assert sorted(loaded_df.select("video_id", "loaded_in").collect()) == [
        ("v1", 1),
        ("v2", 2),
    ]


def test_control_totals_load_skips_processed_files(spark, inputs, lake):
    def make_landing_files(views: int) -> list[dict]:
        return [
            make_landing_file_row(
                f"region=us/{views}.csv", csv_text(["category_id", "views"], [7, views])
            )
        ]

    inputs.add(
        video_categories=[
            {"category_id": 7, "category_title": "seven", "loaded_at": NOON}
        ]
    )
    load_with_control_totals(
        spark, inputs.add(landing_files=make_landing_files(5)), lake
    )
    corrupt_files(inputs.path, "landing_files.parquet/*")
    totals_df = load_with_control_totals(
        spark, inputs.add(landing_files=make_landing_files(9)), lake
    )
    assert [
        row.views_out
        for row in totals_df.filter("stage = 'join'").orderBy("load_no").collect()
    ] == [5, 0, 9]


def test_landing_rereads_processed_files_only_for_runs_with_new_pages(
    spark, inputs, lake, reopen
):
    def land_and_count_rows(lake, *pages: tuple[int, int]) -> dict[int, int]:
        if pages:
            inputs.add(
                chart_pages=[
                    make_chart_page(page_id) | {"run_id": run_id}
                    for page_id, run_id in pages
                ]
            )
        return dict(
            land_run_files(spark, inputs.path, lake)
            .select("run_id", "n_rows")
            .collect()
        )

    assert land_and_count_rows(lake, (1, 10)) == {10: 1}
    corrupt_files(inputs.path, "*/*.parquet")
    assert land_and_count_rows(lake, (2, 20)) == {10: 1, 20: 1}
    assert land_and_count_rows(reopen(lake), (3, 20), (4, 30)) == {10: 1, 20: 2, 30: 1}
    corrupt_files(inputs.path, "*/*.parquet")
    assert land_and_count_rows(reopen(lake)) == {10: 1, 20: 2, 30: 1}


def test_file_is_reprocessed_when_file_or_scope_changes(spark, tmp_path, lake):
    def load_unread_keys(load_id: str, *scope: str) -> list[str]:
        with unread_input(
            Ledger(lake, "taken"), str(tmp_path), "landing_files", load_id, scope
        ) as unread_df:
            return sorted(key for (key,) in unread_df.select("object_key").collect())

    keys = ["region=us/a b%20+é'.csv", "region=us/c.csv"]
    write_files(
        tmp_path / "landing_files",
        [make_landing_file_row(key, "views\n1\n") for key in keys],
    )
    assert (load_unread_keys("1"), load_unread_keys("2")) == (keys, [])
    write_files(
        tmp_path / "landing_files", [make_landing_file_row(keys[0], "views\n1\n2\n")]
    )
    assert (load_unread_keys("3"), load_unread_keys("4", "gb")) == (keys[:1], keys)


def test_retried_load_reads_its_rows_from_files_bookmarked_by_another_load(
    spark, inputs, lake
):
    ledger = Ledger(lake, "taken", "page_id")
    data_dir = inputs.add(chart_pages=[make_chart_page(1)])
    # Simulate the first load failing after it writes to the ledger but before it commits its bookmarks.
    ledger.record(read_input(spark, data_dir, "chart_pages"), "first")
    for load_id, expected_count in [("second", 0), ("first", 1)]:
        with unread_input(ledger, data_dir, "chart_pages", load_id) as pages_df:
            assert ledger.unseen(pages_df, load_id).count() == expected_count
