"""Test the stored output and rerun behavior of the cleansing, merge and load jobs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.building import NOON, make_document_row, make_page_row, raw_row, snapshot
from tests.comparing import (
    assert_same_rows,
    query_duckdb_rows,
    to_local_path,
    collect_rows,
)
from tests.stopping import stopping_at
from trendlake.definitions import load_sql_definitions
from trendlake.jobs import JOBS
from trendlake.plans import warehouse
from trendlake.plans.cleansing import (
    cleanse_raw_statistics,
    cleanse_table,
    drop_null_fields,
    resolve_choice_text,
)
from trendlake.plans.extraction import extract_chart_pages
from trendlake.plans.history import (
    dedupe_snapshots,
    deduplicate_snapshots,
    refresh_daily_summary,
    upsert_statistics,
)
from trendlake.plans.quality import validate_raw_statistics
from trendlake.plans.repairs import mark_removed_videos
from trendlake.schemas import CLEANSED_TYPES
from trendlake.session import get_checkpoint_dir
from trendlake.sources.inputs import read_input
from trendlake.sources.storage import Storage

SQL_DEFINITIONS = load_sql_definitions()


def test_cleansing_reads_only_selected_partitions(spark, inputs, lake, tmp_path):
    raw_df = read_input(
        spark,
        inputs.add(raw_statistics=[raw_row(region="in"), raw_row()]),
        "raw_statistics",
    )
    partitioned_path = tmp_path / "partitioned" / "raw_statistics.parquet"
    raw_df.write.partitionBy("region").parquet(str(partitioned_path))
    # This deliberately corrupt file fails the job unless its partition is pruned.
    (partitioned_path / "region=in" / "broken.parquet").write_text("not parquet")
    assert (
        cleanse_raw_statistics(spark, str(partitioned_path.parent), lake).count() == 1
    )


def test_cleansing_appends_one_file_per_small_region_and_run(spark, sample_data, lake):
    n_rows = cleanse_raw_statistics(spark, sample_data("sf0.01"), lake).count()
    assert (
        cleanse_raw_statistics(spark, sample_data("sf0.01"), lake).count() == 2 * n_rows
    )
    files = to_local_path(lake.table("cleansed_statistics").path).glob("*/*.parquet")
    assert sorted(file.parent.name for file in files) == sorted(
        ["region=ca", "region=gb", "region=us"] * 2
    )


def test_cleansing_reads_from_given_data_dir(spark, inputs, empty_data, lake):
    assert cleanse_raw_statistics(spark, empty_data, lake).isEmpty()
    assert (
        cleanse_raw_statistics(
            spark, inputs.add(raw_statistics=[raw_row()]), lake
        ).count()
        == 1
    )


def test_valid_and_quarantined_rows_reconcile_with_input(spark, odd_data, lake):
    validate_raw_statistics(spark, odd_data, lake)
    valid_rows = collect_rows(spark.table(lake.name("valid_statistics")))
    quarantined_rows = collect_rows(
        spark.table(lake.name("quarantined_statistics")).drop("reasons")
    )
    assert valid_rows and quarantined_rows
    assert_same_rows(
        valid_rows + quarantined_rows,
        query_duckdb_rows("FROM raw_statistics", odd_data),
    )


def test_only_mixed_type_columns_are_stored_as_structs(spark, inputs, lake):
    rows = [raw_row(views="1", likes="2"), raw_row(views="None", likes=" 3")]
    resolve_choice_text(spark, inputs.add(raw_statistics=rows), lake)
    types = dict(lake.table("resolved_statistics").read().dtypes)
    assert (types["views"], types["likes"]) == (
        "struct<long:bigint,string:string>",
        "bigint",
    )


def test_dropping_null_columns_preserves_other_values(spark, odd_data, lake):
    drop_null_fields(spark, odd_data, lake)
    expected_sql = "SELECT * EXCLUDE (thumbnail_link, video_error_or_removed) FROM video_statistics"
    stored_df = lake.table("trimmed_statistics").read()
    expected = query_duckdb_rows(expected_sql, odd_data)
    assert stored_df.columns == list(expected[0])
    assert_same_rows(collect_rows(stored_df), expected)


def test_deduplication_is_idempotent(spark, odd_data, lake):
    dedupe_snapshots(spark, odd_data, lake)
    stored_df = lake.table("snapshots", ["region"]).read()
    assert set(read_input(spark, odd_data, "video_statistics").columns) < set(
        stored_df.columns
    )
    assert_same_rows(
        collect_rows(deduplicate_snapshots(stored_df).drop("n_rows")),
        collect_rows(stored_df.drop("n_rows")),
    )


@pytest.mark.parametrize(
    "name", ["load_warehouse", "pages_to_warehouse", "upsert_statistics"]
)
def test_rerun_loads_no_duplicates(spark, odd_data, lake, reopen, name):
    JOBS[name](spark, odd_data, lake)
    rerun_df = JOBS[name](spark, odd_data, reopen(lake))
    assert_same_rows(
        collect_rows(rerun_df), query_duckdb_rows(SQL_DEFINITIONS[name], odd_data)
    )


@pytest.mark.parametrize(
    ("name", "n_moves"),
    [
        ("upsert_statistics", 3),
        ("upsert_statistics", 24),
        ("refresh_daily_summary", 5),
        ("pages_to_warehouse", 14),
        ("scheduled_warehouse_loads", 30),
        ("scheduled_warehouse_loads", 75),
        ("mark_removed_videos", 1),
    ],
)
def test_rerun_after_failure_produces_same_table(
    spark, odd_data, lake, reopen, name, n_moves
):
    with stopping_at(Storage, "move", after_calls=n_moves):
        JOBS[name](spark, odd_data, lake)
    rerun_df = JOBS[name](spark, odd_data, reopen(lake))
    assert_same_rows(
        collect_rows(rerun_df), query_duckdb_rows(SQL_DEFINITIONS[name], odd_data)
    )


def test_traced_item_count_matches_loaded_row_count(spark, odd_data):
    loaded_df = warehouse.trace_item_losses(spark, odd_data).filter(
        "outcome = 'loaded'"
    )
    n_loaded = sum(row["n_items"] for row in collect_rows(loaded_df))
    assert n_loaded == warehouse.pages_to_warehouse(spark, odd_data).count()


def test_cleansing_reads_landed_csv_by_catalog_name(spark, odd_data, lake):
    landed_df = extract_chart_pages(spark, odd_data, lake)
    cleansed_df = cleanse_table(
        spark, lake, lake.name("extracted_statistics"), "only_ca", ["ca"]
    )
    assert dict(cleansed_df.dtypes) == CLEANSED_TYPES
    assert cleansed_df.count() == landed_df.filter("region = 'ca'").count() > 0


@pytest.mark.parametrize(
    ("stage", "n_earlier"),
    [("extract", 0), ("cleanse", 1), ("_merge_latest", 2), ("warehouse_rows", 4)],
)
def test_failed_stage_blocks_downstream_stages(spark, odd_data, lake, stage, n_earlier):
    with stopping_at(warehouse, stage):
        warehouse.pages_to_warehouse(spark, odd_data, lake)
    tables = [
        "flow_landing",
        "flow_cleansed",
        "flow_categories",
        "flow_regions",
        "flow_warehouse",
        "flow_pages",
    ]
    assert [
        name for name in tables if spark.catalog.tableExists(lake.name(name))
    ] == tables[:n_earlier]


def corrupt_bodies(data_dir: str) -> None:
    """Zero out only the Parquet `body` column chunks so that any job that reads them fails."""
    for file in to_local_path(data_dir).glob("*/*.parquet"):
        content = bytearray(file.read_bytes())
        metadata = pq.read_metadata(file)
        chunk = metadata.row_group(0).column(metadata.schema.names.index("body"))
        start = chunk.dictionary_page_offset
        size = chunk.total_compressed_size
        content[start : start + size] = bytes(size)
        file.write_bytes(content)


def test_incremental_load_ingests_only_new_pages_without_reading_old_bodies(
    spark, inputs, lake
):
    def make_chart_page(page_id):
        return make_page_row(
            page_id,
            {
                "items": [
                    {
                        "id": f"v{page_id}",
                        "snippet": {"categoryId": 1},
                        "statistics": {},
                    }
                ]
            },
        )

    category_doc = make_document_row(
        "categories/a", {"items": [{"id": 1, "snippet": {"title": "one"}}]}
    )
    warehouse.pages_to_warehouse(
        spark,
        inputs.add(chart_pages=[make_chart_page(1)], dimension_docs=[category_doc]),
        lake,
    )
    corrupt_bodies(inputs.path)
    inputs.add(chart_pages=[make_chart_page(2)])
    for _ in range(2):
        loaded_df = warehouse.pages_to_warehouse(spark, inputs.path, lake, "second")
        assert sorted(row.video_id for row in loaded_df.collect()) == ["v1", "v2"]


def test_defers_rows_until_category_arrives_and_keeps_title_as_of_load(
    spark, inputs, lake
):
    def make_chart_page(page_id, category_id, day_offset):
        item = {
            "id": f"v{page_id}",
            "snippet": {"categoryId": category_id},
            "statistics": {},
        }
        return make_page_row(
            page_id, {"items": [item]}, fetched_at=NOON + timedelta(day_offset)
        )

    def make_category_doc(day_offset, title, *category_ids):
        items = [
            {"id": category_id, "snippet": {"title": title}}
            for category_id in category_ids
        ]
        return make_document_row(
            f"categories/{day_offset}", {"items": items}, NOON + timedelta(day_offset)
        )

    def run_loads():
        loaded_df = JOBS["scheduled_warehouse_loads"](
            spark, inputs.path, lake, ["2024-01-06"]
        )
        return sorted(
            loaded_df.select(
                "video_id", "category_title", "taken_in", "loaded_in"
            ).collect()
        )

    inputs.add(
        chart_pages=[
            make_chart_page(1, 1, 0),
            make_chart_page(2, 2, 0),
            make_chart_page(3, 3, 0),
        ],
        dimension_docs=[
            make_category_doc(0, "old", 1),
            make_category_doc(5, "new", 1, 2),
        ],
    )
    initial_rows = run_loads()
    assert initial_rows == [("v1", "old", 1, 1), ("v2", "new", 1, 2)]
    corrupt_bodies(inputs.path)
    inputs.add(
        chart_pages=[make_chart_page(4, 1, -9)],
        dimension_docs=[make_category_doc(-9, "late", 1, 3)],
    )
    assert run_loads() == [*initial_rows, ("v3", "late", 1, 3), ("v4", "new", 3, 3)]


def test_flagging_rewrites_only_partitions_with_changed_flags(spark, inputs, lake):
    history = [
        snapshot("gone"),
        snapshot("live", "24.05.02"),
        snapshot("live", region="ca"),
    ]
    chart_items = [{"id": video_id, "statistics": {}} for video_id in ("gone", "live")]
    inputs.add(
        video_statistics=history, chart_pages=[make_page_row(1, {"items": chart_items})]
    )
    files_before = set(mark_removed_videos(spark, inputs.path, lake).inputFiles())
    lake_paths_before = set(to_local_path(lake.root).rglob("*"))
    mark_removed_videos(spark, inputs.path, lake)
    assert set(to_local_path(lake.root).rglob("*")) == lake_paths_before

    inputs.add(
        chart_pages=[
            make_page_row(
                2, {"items": [{"id": "gone"}]}, fetched_at=NOON + timedelta(1)
            )
        ]
    )
    flagged_df = mark_removed_videos(spark, inputs.path, lake)
    assert_same_rows(
        collect_rows(flagged_df),
        query_duckdb_rows(SQL_DEFINITIONS["mark_removed_videos"], inputs.path),
    )
    (rewritten_file,) = files_before - set(flagged_df.inputFiles())
    assert "region=us/snapshot_month=2024-01" in rewritten_file


def test_repeated_upsert_writes_nothing(spark, inputs, lake):
    inputs.add(
        video_statistics=[snapshot()],
        raw_statistics=[raw_row(landed_at=NOON + timedelta(1)), raw_row("w")],
    )
    files = sorted(upsert_statistics(spark, inputs.path, lake).inputFiles())
    assert sorted(upsert_statistics(spark, inputs.path, lake).inputFiles()) == files


def test_refresh_skips_already_processed_loads(spark, inputs, lake):
    first_load_at = NOON + timedelta(days=40)
    second_load_at = NOON + timedelta(days=50)
    inputs.add(
        video_statistics=[
            snapshot(views=1, loaded_at=first_load_at),
            snapshot(region="ca", views=2, loaded_at=second_load_at),
        ]
    )
    refresh_daily_summary(spark, inputs.path, lake)
    # Backdate the 'us' row to an already processed load time to detect whether its day is reread.
    inputs.add(
        video_statistics=[
            snapshot(views=4, loaded_at=first_load_at),
            snapshot(region="ca", views=8, loaded_at=second_load_at),
        ]
    )
    summary_df = refresh_daily_summary(spark, inputs.path, lake)
    assert dict(summary_df.select("region", "total_views").collect()) == {
        "us": 1,
        "ca": 10,
    }


def test_upsert_rewrites_only_affected_day_partitions(spark, inputs, lake):
    history = [
        snapshot(views=1),
        snapshot(trending_date="24.06.01"),
        snapshot(video_id=""),
    ]
    inputs.add(video_statistics=history, raw_statistics=[])
    files_before = upsert_statistics(
        spark, inputs.path, lake, period="day"
    ).inputFiles()

    inputs.add(
        raw_statistics=[
            raw_row(views="2", landed_at=NOON + timedelta(1)),
            raw_row(trending_date=""),
        ]
    )
    merged_df = upsert_statistics(spark, inputs.path, lake, period="day")
    assert {row["merge_action"]: row["views"] for row in collect_rows(merged_df)} == {
        "updated": 2,
        "kept": None,
    }
    (unchanged_file,) = set(files_before) & set(
        lake.stored_table("current_statistics").read().inputFiles()
    )
    assert "2024-01-06" in unchanged_file
    assert spark.table(lake.name("unkeyed_statistics")).count() == 2


def test_upsert_cleans_up_intermediate_results(spark, inputs, lake):
    inputs.add(
        video_statistics=[snapshot()],
        raw_statistics=[raw_row(landed_at=NOON + timedelta(1))],
    )
    checkpoint_storage = Storage(spark, f"{get_checkpoint_dir(spark)}/trendlake_steps")
    entries_before = checkpoint_storage.entries()
    for _ in range(2):
        (merged_row,) = upsert_statistics(spark, inputs.path, lake).collect()
        assert merged_row.merge_action == "updated"
    assert checkpoint_storage.entries() == entries_before


def test_daily_upsert_rejects_table_partitioned_by_month(spark, inputs, lake, reopen):
    upsert_statistics(
        spark, inputs.add(video_statistics=[snapshot()], raw_statistics=[]), lake
    )
    for target_lake in (lake, reopen(lake)):
        with pytest.raises((AnalysisException, ValueError), match="snapshot_day"):
            upsert_statistics(spark, inputs.path, target_lake, period="day")


def test_refresh_recomputes_only_affected_days_and_is_idempotent(spark, inputs, lake):
    late_load_at = NOON + timedelta(days=40)
    inputs.add(video_statistics=[snapshot(views=1), snapshot(region="ca", views=2)])
    refresh_daily_summary(spark, inputs.path, lake)
    # The 'ca' row was loaded before the cutoff, so its day must not be recomputed.
    inputs.add(
        video_statistics=[
            snapshot(views=4, loaded_at=late_load_at),
            snapshot(region="ca", views=8),
        ]
    )
    for _ in range(2):
        summary_df = refresh_daily_summary(spark, inputs.path, lake).drop(
            "snapshot_date"
        )
        assert sorted(map(tuple, summary_df.collect())) == [
            ("ca", 1, 1, 2, "kept"),
            ("us", 2, 1, 5, "updated"),
        ]
