"""Tests for extraction and pagination. All API responses, including malformed ones, are synthetic."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import InputTables, make_page_row
from tests.comparing import assert_same_rows, to_local_path, collect_rows
from trendlake.plans.chart_items import flatten_chart_items, resolve_choice_json
from trendlake.plans.extraction import (
    export_quoted_lines,
    extract_chart_pages,
    build_landing_rows,
)
from trendlake.plans.paging import (
    resolve_page_chains,
    find_missing_requests,
    scan_listed_regions,
)
from trendlake.schemas import LANDING_COLUMNS
from trendlake.session import create_literal_df, materialize
from trendlake.sources.inputs import read_input
from trendlake.sources.pages import fetch_pages

MINIMAL_ROW = dict.fromkeys(LANDING_COLUMNS, "") | {
    "video_id": "a",
    "trending_date": "24.05.01",
    "tags": "[none]",
    "views": "0",
    "likes": "0",
    "dislikes": "0",
    "comment_count": "0",
    "comments_disabled": "True",
    "ratings_disabled": "True",
    "region": "us",
}

# Pairs of (item JSON fragment, expected overrides to MINIMAL_ROW). MINIMAL_ROW is the row for an
# item with only an id and empty statistics. None means the item is dropped.
ITEM_CASES = [
    ("", {}),
    ('"id": null', None),
    ('"id": {"videoId": "a"}', None),
    ('"id": 12', {"video_id": "12"}),
    ('"statistics": null', None),
    ('"statistics": "none"', None),
    ('"statistics": {"likeCount": "9"}', {}),
    (
        '"statistics": {"likeCount": 9, "dislikeCount": null}',
        {"likes": "9", "dislikes": "", "ratings_disabled": "False"},
    ),
    ('"statistics": {"likeCount": "9", "dislikeCount": [1]}', {}),
    ('"statistics": {"commentCount": 0}', {"comments_disabled": "False"}),
    ('"statistics": {"viewCount": null}', {"views": ""}),
    ('"statistics": {"viewCount": {}}', {}),
    ('"statistics": {"viewCount": 123456789.50}', {"views": "123456789.50"}),
    ('"snippet": []', {}),
    (
        '"snippet": {"title": null, "description": {"text": "x"}, "channelTitle": "c"}',
        {"channel_title": "c"},
    ),
    ('"snippet": {"title": "{\\"a\\": 1}\\n[b]\\r"}', {"title": "{a: 1}[b]\r"}),
    ('"snippet": {"tags": []}', {"tags": ""}),
    ('"snippet": {"tags": "a"}', {}),
    ('"snippet": {"tags": ["a", null, 1.0, "b\\"c"]}', {"tags": "a||1.0|bc"}),
    ('"snippet": {"thumbnails": {"high": {"url": "u"}}}', {}),
    ('"snippet": {"thumbnails": {"default": {"url": "u"}}}', {"thumbnail_link": "u"}),
]


def test_maps_item_fields_to_landing_columns(spark, inputs):
    def make_item_json(fragment: str) -> str:
        defaults = [
            field
            for field in ('"id": "a"', '"statistics": {}')
            if not fragment.startswith(field[:4])
        ]
        return "{" + ", ".join(filter(None, [*defaults, fragment])) + "}"

    body = (
        '{"items": ['
        + ", ".join(
            [*(make_item_json(fragment) for fragment, _ in ITEM_CASES), "7", "null"]
        )
        + "]}"
    )
    pages_df = read_input(
        spark, inputs.add(chart_pages=[make_page_row(1, body)]), "chart_pages"
    )
    assert_same_rows(
        collect_rows(build_landing_rows(pages_df)),
        [
            MINIMAL_ROW | {"page_id": 1, "item_no": item_no} | overrides
            for item_no, (_, overrides) in enumerate(ITEM_CASES)
            if overrides is not None
        ],
    )


def make_body_with_titles(*titles: str) -> dict:
    return {
        "items": [
            {
                "id": title,
                "snippet": {"title": title, "description": title},
                "statistics": {},
            }
            for title in titles
        ]
    }


@given(
    st.lists(
        st.text(" \t\r\n\"',\\#|\x00\x1a\x85\u2028\ufeffé😀a", max_size=5), min_size=150
    )
)
def test_landing_preserves_text_except_line_feeds_and_quotes(
    spark, tmp_path_factory, titles
):
    data_dir = InputTables(tmp_path_factory.mktemp("pages")).add(
        chart_pages=[make_page_row(1, make_body_with_titles(*titles))]
    )
    cleaned = [title.replace("\n", "").replace('"', "") for title in titles]
    assert_same_rows(
        collect_rows(extract_chart_pages(spark, data_dir)),
        [
            MINIMAL_ROW | {"video_id": text, "title": text, "description": text}
            for text in cleaned
        ],
    )


def test_extraction_writes_standard_csv_and_preserves_earlier_runs(spark, inputs, lake):
    titles = ["x\ry", "p,q\\", " pad "]
    inputs.add(
        chart_pages=[
            make_page_row(1, make_body_with_titles(*titles)),
            make_page_row(2, make_body_with_titles("b"), region_code="GB"),
        ]
    )
    extract_chart_pages(spark, inputs.path, lake)
    assert extract_chart_pages(spark, inputs.path, lake, regions=["GB"]).count() == 4

    table_dir = to_local_path(lake.table("extracted_statistics").path)
    assert sorted(path.name for path in table_dir.glob("region=*")) == [
        "region=gb",
        "region=us",
    ]
    (file,) = table_dir.glob("region=us/*.csv")
    assert file.read_bytes().startswith(",".join(LANDING_COLUMNS).encode() + b"\r\n")
    with file.open(newline="", encoding="utf-8") as lines:
        assert sorted(record["title"] for record in csv.DictReader(lines)) == sorted(
            titles
        )


def test_reports_extraction_problems(spark, inputs, lake):
    pages = [
        make_page_row(1, None, http_status=504),
        make_page_row(2, '{"items": ['),
        make_page_row(
            3,
            {
                "items": [
                    {"id": "a", "statistics": {}},
                    {"statistics": {}},
                    {"id": "removed"},
                ]
            },
        ),
        make_page_row(4, {}),
        make_page_row(5, "<html>", region_code="FR"),
    ]
    assert extract_chart_pages(spark, inputs.add(chart_pages=pages), lake).count() == 1
    problems_df = (
        lake.table("extraction_problems").read().select("page_id", "item_no", "problem")
    )
    assert sorted(map(tuple, problems_df.collect())) == [
        (1, None, "failed_response"),
        (2, None, "unreadable_body"),
        (3, 1, "item_without_id"),
    ]


def test_export_writes_one_fully_quoted_line_per_row(spark, odd_data, lake):
    rows = collect_rows(export_quoted_lines(spark, odd_data, lake))
    files = to_local_path(lake.table("quoted_lines").path).glob("region=us/*.txt")
    lines = [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]
    assert Counter(lines) == Counter(
        row["csv_line"] for row in rows if row["region"] == "us"
    )
    assert {line.count('"') for line in lines} == {32}


def test_flatten_keeps_all_leaf_fields_and_rejects_column_name_collisions(
    spark, inputs, lake
):
    item = {
        "id": ["a"],
        "New": {"Field": 1.5},
        "snippet": {"tags": ["x", "y"], "live": {}},
    }
    (result,) = collect_rows(
        flatten_chart_items(
            spark, inputs.add(chart_pages=[make_page_row(1, {"items": [item]})]), lake
        )
    )
    assert (result["id"], result["snippet_title"], result["n_tags"]) == (None, None, 2)
    assert collect_rows(lake.table("chart_items").read()) == [
        {
            "page_id": 1,
            "item_no": 0,
            "new_field": "1.5",
            "id": ["a"],
            "snippet_tags": ["x", "y"],
        }
    ]
    inputs.add(chart_pages=[make_page_row(2, {"items": [{"new_field": 1}]})])
    with pytest.raises(ValueError, match="new_field"):
        flatten_chart_items(spark, inputs.path)


def test_view_counts_are_stored_by_json_type(spark, inputs, lake):
    counts = ["1", '"1"', "1.0", "null", "true", "[]", "9223372036854775808"]
    items = [
        f'{{"statistics": {{"viewCount": {count}, "likeCount": 2}}}}'
        for count in counts
    ]
    body = (
        '{"items": ['
        + ", ".join([*items, '{"statistics": {}}', '{"statistics": 1}'])
        + "]}"
    )
    result_df = resolve_choice_json(
        spark, inputs.add(chart_pages=[make_page_row(1, body)]), lake
    )
    assert [tuple(row)[2:] for row in result_df.orderBy("item_no").collect()] == [
        ("long", 1, None, None),
        ("string", None, None, "1"),
        ("double", None, 1.0, None),
        ("null", None, None, None),
        ("other", None, None, None),
        ("other", None, None, None),
        ("double", None, 2.0**63, None),
        ("absent", None, None, None),
    ]
    stored_schema = lake.table("item_statistics").read().schema
    assert stored_schema["viewCount"].dataType.names == [
        "long",
        "double",
        "boolean",
        "string",
        "array",
    ]
    assert stored_schema["likeCount"].dataType.simpleString() == "bigint"


def test_reads_region_list_from_text_file(spark, inputs, tmp_path: Path):
    inputs.add(chart_pages=[make_page_row(1, make_body_with_titles("a", "b"))])
    (tmp_path / "regions.txt").write_bytes(b" US\r\n\n\tus\nUS\n")
    result_df = scan_listed_regions(spark, inputs.path, str(tmp_path / "regions.txt"))
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "US", 1, 1, 2),
        (2, "", 0, 0, 0),
        (3, "us", 0, 0, 0),
        (4, "US", 1, 1, 2),
    ]


def test_fetch_follows_page_tokens_and_resumes_missing_requests(spark):
    responses = {
        ("US", None): {"nextPageToken": "a", "items": [{}]},
        ("US", "a"): {"nextPageToken": "b", "items": []},
        ("US", "b"): {"items": [{}, {}]},
        ("CA", None): {"nextPageToken": "a"},
        ("CA", "a"): {"nextPageToken": "a"},
    }

    def make_fetcher(rate_limit_at):
        def fetch(region, token):
            return (
                (429, None)
                if (region, token) == rate_limit_at
                else (200, json.dumps(responses[region, token]))
            )

        return fetch

    request_rows = [{"run_id": 1, "region_code": region} for region in ("US", "CA")]
    requests_df = create_literal_df(
        spark, request_rows, "run_id bigint, region_code string, page_token string"
    )
    first_pass_df = materialize(
        fetch_pages(requests_df, make_fetcher(rate_limit_at=("US", "a")))
    )
    missing_df = find_missing_requests(first_pass_df, ["US", "CA"])
    assert [tuple(row) for row in missing_df.collect()] == [
        (1, "US", "a", 1, 429, "rate_limited")
    ]

    all_pages_df = first_pass_df.unionByName(
        materialize(fetch_pages(missing_df, make_fetcher(rate_limit_at=None)))
    )
    assert find_missing_requests(all_pages_df, ["US", "CA"]).isEmpty()
    chains_df = resolve_page_chains(all_pages_df).select(
        "region_code", "page_no", "n_items", "chain_end"
    )
    assert sorted(map(tuple, chains_df.collect())) == [
        ("CA", 1, 0, None),
        ("CA", 2, 0, "loop"),
        ("US", 1, 1, None),
        ("US", 2, 0, None),
        ("US", 3, 2, "complete"),
    ]
