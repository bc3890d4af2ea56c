"""Tests for landing, normalizing and upserting dimension documents. Malformed documents are synthetic."""

import json
from datetime import timedelta

from tests.building import NOON, make_document_row
from tests.comparing import assert_same_rows, to_local_path, collect_rows
from tests.stopping import stopping_at
from trendlake.plans.dimensions import (
    prepare_dimension_documents,
    upsert_category_dimension,
)
from trendlake.plans.normalizing import (
    evolve_dimension_schema,
    normalize,
    normalize_dimension_documents,
)
from trendlake.sources.inputs import read_input, read_objects
from trendlake.sources.ledger import Ledger
from trendlake.sources.table import LOAD_ID

NEXT_DAY = NOON + timedelta(days=1)


def make_category_row(category_id, title, region="us", loaded_at=NOON) -> dict:
    keys = {"category_id": category_id, "region": region}
    return {**keys, "category_title": title, "loaded_at": loaded_at}


def items(*values) -> dict:
    return {"items": list(values)}


def collect_problems(table) -> list[tuple]:
    return sorted(
        (row["object_key"], row["problem"]) for row in collect_rows(table.read())
    )


def test_landed_documents_are_json_objects_readable_by_normalize(spark, inputs, lake):
    inputs.add(
        video_categories=[
            make_category_row(10, "Ten"),
            make_category_row(9, 'N"ine\n'),
            make_category_row(1, None, "ca"),
        ],
        chart_regions=[{"region": "us", "region_name": "United States"}],
    )
    prepare_dimension_documents(spark, inputs.path, lake)
    documents_dir = lake.table("category_documents").path
    documents_by_partition = {
        file.parent.name: json.loads(file.read_text())
        for file in to_local_path(documents_dir).glob("*/*.json")
    }
    assert documents_by_partition == {
        "region=ca": items(),
        "region=us": items(
            {"id": "9", "snippet": {"title": 'N"ine\n'}},
            {"id": "10", "snippet": {"title": "Ten"}},
        ),
    }
    write_result = normalize(
        read_objects(spark, documents_dir, "*.json", "body"),
        lake.table("t"),
        lake.table("p"),
    )
    assert {row["id"] for row in collect_rows(write_result.table.read())} == {"9", "10"}


def test_normalize_preserves_leaf_fields_and_reports_invalid_documents(
    spark, inputs, lake
):
    documents = [
        make_document_row(
            "a",
            '{"items": [7, {"id": 1.50, "etag": {"v": 1}, "aliases": ["x"], "e": {}}, {}]}',
        ),
        make_document_row("cut", '{"items": ['),
        make_document_row("bare", {"items": {}}),
        make_document_row("empty", items()),
    ]
    result_df = normalize_dimension_documents(
        spark, inputs.add(dimension_docs=documents), lake
    )
    assert sorted(tuple(row)[:4] for row in result_df.collect()) == [
        ("a", 1, "1.50", None),
        ("a", 2, None, None),
    ]
    stored_df = spark.table(lake.name("dimension_items")).filter("item_no = 1")
    assert collect_rows(stored_df.drop("object_key", "landed_at", "item_no")) == [
        {"aliases": ["x"], "etag_v": "1", "id": "1.50"}
    ]
    problems = collect_problems(lake.table("dimension_items_problems"))
    assert problems == [("bare", "no_items"), ("cut", "unreadable")]


def test_normalize_reports_written_files_and_respects_write_mode(
    spark, inputs, lake, reopen
):
    inputs.add(
        dimension_docs=[
            make_document_row("first", items({"id": "a", "Title": "upper"})),
            make_document_row(
                "second", items({"id": ["b"], "title": "lower", "Title": "again"})
            ),
        ]
    )

    def run_normalize(lake, key, mode):
        documents_df = read_input(spark, inputs.path, "dimension_docs").filter(
            f"object_key = '{key}'"
        )
        return normalize(documents_df, lake.table("t"), lake.table("p"), mode)

    first_files = run_normalize(lake, "first", "append").files.collect()
    second_result = run_normalize(reopen(lake), "second", "append")
    stored_df = second_result.table.read()
    assert sorted(first_files + second_result.files.collect()) == sorted(
        second_result.table.manifest().select("file_path").collect()
    )
    assert_same_rows(
        collect_rows(stored_df.drop("object_key", "landed_at", "item_no")),
        [
            {"Title": "upper", "id": "a", "id_2": None, "title_2": None},
            {"Title": "again", "id": None, "id_2": ["b"], "title_2": "lower"},
        ],
    )
    assert collect_rows(
        run_normalize(lake, "first", "overwrite").table.read().select("id")
    ) == [{"id": "a"}]


def test_load_reports_only_its_own_files(spark, inputs, lake):
    inputs.add(dimension_docs=[make_document_row("a", items({"id": 1}))])
    documents_df = read_input(spark, inputs.path, "dimension_docs")
    target_table = lake.table("t", [LOAD_ID])
    problems_table = lake.table("p", [LOAD_ID])
    for load_id in ("first", "second"):
        ((file_path,),) = normalize(
            documents_df, target_table, problems_table, load_id=load_id
        ).files.collect()
        assert f"load_id={load_id}" in file_path


def test_schema_evolution_widens_types_without_data_loss(spark, inputs, lake, reopen):
    inputs.add(
        dimension_docs=[
            make_document_row(
                "1", items({"id": 7, "weight": 2**53 + 1, "also": ["x"], "w": 2**53})
            )
        ]
    )
    evolve_dimension_schema(spark, inputs.path, lake)
    assert spark.table(lake.name("dimension_fields")).dtypes[3:] == [
        ("also", "array<string>"),
        ("id", "bigint"),
        ("w", "bigint"),
        ("weight", "bigint"),
    ]

    drifted_item = {
        "id": "seven",
        "weight": 0.5,
        "w": 0.5,
        "also": True,
        "new": {"flag": False},
    }
    inputs.add(dimension_docs=[make_document_row("2", items(drifted_item), NEXT_DAY)])
    with stopping_at(Ledger, "record", after_calls=1):
        evolve_dimension_schema(spark, inputs.path, lake)
    lake = reopen(lake)
    drift_report = collect_rows(evolve_dimension_schema(spark, inputs.path, lake))
    assert {
        row["field_path"]: (row["json_types"], row["column_type"], row["n_docs"])
        for row in drift_report
    } == {
        "id": ("long,string", "string", 2),
        "w": ("double,long", "double", 2),
        "weight": ("double,long", "string", 2),
        "also": ("array,boolean", "string", 2),
        "new.flag": ("boolean", "boolean", 1),
    }
    assert_same_rows(
        collect_rows(
            spark.table(lake.name("dimension_fields")).drop(
                "object_key", "landed_at", "item_no"
            )
        ),
        [
            {
                "also": '["x"]',
                "id": "7",
                "new_flag": None,
                "w": 2.0**53,
                "weight": str(2**53 + 1),
            },
            {
                "also": "true",
                "id": "seven",
                "new_flag": False,
                "w": 0.5,
                "weight": "0.5",
            },
        ],
    )
    raw_text_df = lake.table("dimension_text").read()
    assert {row["weight"] for row in collect_rows(raw_text_df)} == {
        str(2**53 + 1),
        "0.5",
    }


def test_category_upsert_is_idempotent(spark, inputs, lake, reopen):
    def make_item(category_id, title):
        return {"id": category_id, "snippet": {"title": title}}

    document_body = items(
        make_item(1, "Same"),
        make_item("2", "Renamed"),
        make_item(4, "New"),
        make_item("x", "Bad"),
        make_item(3, 3),
    )
    inputs.add(
        video_categories=[
            make_category_row(1, "Same"),
            make_category_row(2, "Old"),
            make_category_row(3, "Untouched"),
        ],
        dimension_docs=[
            make_document_row("categories/region=us/a.json", document_body, NEXT_DAY),
            make_document_row("categories/region=us/b.json", "{", NEXT_DAY),
        ],
    )
    for current_lake in (lake, reopen(lake)):
        merged_df = upsert_category_dimension(spark, inputs.path, current_lake)
        assert sorted(tuple(row)[1:] for row in merged_df.collect()) == [
            (1, "Same", NEXT_DAY, "kept"),
            (2, "Renamed", NEXT_DAY, "updated"),
            (3, "Untouched", NOON, "kept"),
            (4, "New", NEXT_DAY, "inserted"),
        ]
    assert [
        problem for _, problem in collect_problems(lake.table("category_problems"))
    ] == [
        "skipped_item",
        "skipped_item",
        "unreadable",
    ]
