"""Tests for malformed items and records with thousands of fields. All test data is synthetic."""

import json

import pytest

from tests.building import (
    NOON,
    csv_text,
    make_document_row,
    make_landing_file_row,
    make_arrival_event_row,
    make_page_row,
)
from tests.comparing import to_local_path, collect_rows
from trendlake.jobs import JOBS
from trendlake.operators.naming import MAX_COLUMNS
from trendlake.sources.inputs import read_objects_by_key

OVER_LIMIT_FIELDS = {f"k{i}": i for i in range(MAX_COLUMNS + 1)}

STATISTICS = {
    "text": "n/a",
    "null": None,
    "list": {"viewCount": [1], "likeCount": 5, "dislikeCount": {}},
    "broken": {"viewCount": "1\n2", "likeCount": 7},
}


@pytest.fixture
def odd_items(inputs):
    items = [
        {"id": video_id, "snippet": {"categoryId": 1}, "statistics": statistics}
        for video_id, statistics in STATISTICS.items()
    ]
    return inputs.add(
        chart_pages=[make_page_row(1, {"items": items})],
        dimension_docs=[
            make_document_row(
                "categories/a", {"items": [{"id": 1, "snippet": {"title": "one"}}]}
            )
        ],
        video_categories=[
            {
                "category_id": 1,
                "category_title": "one",
                "region": "us",
                "loaded_at": NOON,
            }
        ],
        region_list_lines=[{"line_no": 1, "line_text": "US"}],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "extract_chart_pages",
            "video_id views likes",
            [("broken", "12", "0"), ("list", "0", "0")],
        ),
        (
            "stream_extract_pages",
            "video_id views likes",
            [("broken", "12", "0"), ("list", "", "5"), ("text", "0", "0")],
        ),
        (
            "pages_to_warehouse",
            "video_id views likes",
            [("broken", None, 0), ("list", None, 5), ("text", 0, 0)],
        ),
        ("category_report_from_pages", "n_rows total_views total_likes", [(3, 0, 5)]),
        ("scan_listed_regions", "n_items", [(3,)]),
        ("landing_object_keys", "n_rows", [(3,)]),
    ],
)
def test_malformed_items_follow_job_specific_rules(
    spark, odd_items, job, columns, expected
):
    assert (
        sorted(JOBS[job](spark, odd_items).select(*columns.split()).collect())
        == expected
    )


def collect_too_wide_rejects(lake, table, column):
    rejects_df = read_lake_table(lake, table).filter("problem = 'too_many_fields'")
    return [value for (value,) in rejects_df.select(column).collect()]


def read_overflow_values(lake, table):
    return {
        row["path"][-1]: int(row["value"])
        for row in collect_rows(read_lake_table(lake, f"{table}_overflow"))
    }


def read_lake_table(lake, name):
    return lake.spark.table(lake.name(name))


@pytest.mark.parametrize(
    ("job", "table", "problems", "n_rows"),
    [
        (
            "normalize_dimension_documents",
            "dimension_items",
            "dimension_items_problems",
            2,
        ),
        ("normalize_on_arrival", "announced_items", "announced_document_problems", 2),
        (
            "evolve_dimension_schema",
            "dimension_text",
            "dimension_problems",
            len(OVER_LIMIT_FIELDS) + 2,
        ),
    ],
)
def test_document_over_column_limit_is_preserved_and_reported(
    spark, inputs, lake, job, table, problems, n_rows
):
    documents = [
        make_document_row("wide.json", {"items": [{"id": 1, **OVER_LIMIT_FIELDS}]}),
        make_document_row("good.json", {"items": [{"id": 2, "own": 3}]}),
    ]
    inputs.add(
        dimension_docs=documents,
        arrival_events=[make_arrival_event_row(1, "wide.json", "good.json")],
    )
    assert JOBS[job](spark, inputs.path, lake).count() == n_rows
    wide_row, valid_row = collect_rows(read_lake_table(lake, table).orderBy("id"))
    assert (json.loads(wide_row["overflow"]), valid_row["own"]) == (
        {"id": 1, **OVER_LIMIT_FIELDS},
        "3",
    )
    assert collect_too_wide_rejects(lake, problems, "object_key") == ["wide.json"]
    assert read_overflow_values(lake, table) == OVER_LIMIT_FIELDS


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("flatten_chart_items", "chart_items"),
        ("resolve_choice_json", "item_statistics"),
    ],
)
def test_item_over_column_limit_is_preserved_and_reported(
    spark, inputs, lake, job, table
):
    items = [
        {"id": "good", "statistics": {"viewCount": 1}},
        {"id": "wide", "statistics": {"viewCount": 2, **OVER_LIMIT_FIELDS}},
    ]
    assert (
        JOBS[job](
            spark, inputs.add(chart_pages=[make_page_row(1, {"items": items})]), lake
        ).count()
        == 2
    )
    assert (
        f'"k{MAX_COLUMNS}":{MAX_COLUMNS}'
        in read_lake_table(lake, table).filter("item_no = 1").first().overflow
    )
    assert collect_too_wide_rejects(lake, f"{table}_problems", "item_no") == [1]
    assert read_overflow_values(lake, table) == OVER_LIMIT_FIELDS


def test_name_collision_raises_even_for_overflow_fields(spark, inputs):
    inputs.add(
        chart_pages=[make_page_row(1, {"items": [{**OVER_LIMIT_FIELDS, "K7": 0}]})]
    )
    with pytest.raises(ValueError, match="both flatten to 'k7'"):
        JOBS["flatten_chart_items"](spark, inputs.path)


def test_header_over_column_limit_is_profiled_preserved_and_reported(
    spark, inputs, lake
):
    wide_file = make_landing_file_row(
        "region=us/wide.csv",
        csv_text(["views", *OVER_LIMIT_FIELDS], [1, *OVER_LIMIT_FIELDS.values()]),
    )
    inputs.add(
        landing_files=[
            wide_file,
            make_landing_file_row(
                "region=us/good.csv", csv_text(["views", "own"], [2, "x"])
            ),
        ]
    )
    profile = {
        row[0]: row[1:]
        for row in JOBS["crawl_landing_files"](spark, inputs.path, lake).collect()
    }
    assert profile == {
        "views": ("bigint", 2, 2),
        "own": ("string", 1, 1),
    } | dict.fromkeys(OVER_LIMIT_FIELDS, ("bigint", 1, 1))
    assert read_lake_table(lake, "landed").filter("views = 1").first().overflow == {
        k: str(v) for k, v in OVER_LIMIT_FIELDS.items()
    }
    assert read_lake_table(lake, "landed_columns").filter(
        "view_column IS NULL"
    ).count() == len(OVER_LIMIT_FIELDS)
    statistics_df = JOBS["profile_landed_columns"](spark, inputs.path, lake)
    assert statistics_df.filter("column_name = 'k9'").collect() == [
        ("us", "k9", "bigint", 1, 1, 9.0, 9.0)
    ]


@pytest.mark.parametrize("n_missing", [0, 5_000])
def test_read_objects_by_key_opens_only_requested_files(spark, tmp_path, n_missing):
    docs_dir = tmp_path / "dimension_docs"
    docs_dir.mkdir()
    for name in ("a +%é.json", "other.json"):
        (docs_dir / name).write_text("{}")
    missing_keys = [(f"{i}.json",) for i in range(n_missing)]
    keys_df = spark.createDataFrame(
        [("a +%é.json",), *missing_keys], "object_key string"
    )
    objects_df = read_objects_by_key(spark, str(tmp_path), "dimension_docs", keys_df)
    # Corrupt the checksum so that Hadoop fails if the unrequested file is opened.
    (to_local_path(str(docs_dir)) / ".other.json.crc").write_bytes(
        b"crc\0\0\0\2\0\0\0\0\0"
    )
    assert objects_df.select("object_key", "body").collect() == [("a +%é.json", "{}")]
