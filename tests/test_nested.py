"""Test archiving of nested, mixed-type documents against Python's JSON parser. Edge cases use synthetic data."""

import json
import random
from collections.abc import Iterator

import pytest

from tests.building import make_document_row
from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from trendlake.plans.archive import archive_nested_documents, read_archived_values

JSON_TYPE_NAMES = {int: "long", float: "double", bool: "boolean", str: "string"}


def flatten_scalars(value: object, path: str = "") -> Iterator[dict]:
    if isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from flatten_scalars(
                child, path + "/" + str(key).replace("~", "~0").replace("/", "~1")
            )
    elif value is not None:
        value = (
            float(value)
            if type(value) is int and not -(2**63) <= value < 2**63
            else value
        )
        values = {
            f"value_{name}": value if py_type is type(value) else None
            for py_type, name in JSON_TYPE_NAMES.items()
        }
        yield {"path": path, "value_type": JSON_TYPE_NAMES[type(value)], **values}


def reference_values(data_dir: str) -> list[dict]:
    rows = []
    for row in query_duckdb_rows("FROM dimension_docs", data_dir):
        try:
            parsed = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(parsed, dict):
            rows += [
                {"object_key": row["object_key"], **scalar}
                for scalar in flatten_scalars(parsed)
            ]
    return rows


def test_archive_round_trips_all_sample_scalars(spark, sample_data):
    data_dir = sample_data("sf0.01")
    assert_same_rows(
        collect_rows(archive_nested_documents(spark, data_dir)),
        reference_values(data_dir),
    )


def test_mixed_type_field_becomes_struct_at_any_depth(spark, inputs, lake, reopen):
    bodies = [
        {"a": [{"n": 1, "tags": ["x", 2]}], "b": {"c": True}},
        {"a": [{"n": "1"}], "b": [0.5]},
    ]
    bodies += ["{", [1]]
    inputs.add(
        dimension_docs=[
            make_document_row(f"{index}", body) for index, body in enumerate(bodies)
        ]
    )
    archive_nested_documents(spark, inputs.path, lake)
    archive_df = spark.table(lake.name("document_archive"))
    assert dict(archive_df.dtypes)["document"].replace(
        ",overflow:map<string,variant>", ""
    ) == (
        "struct<a:array<struct<n:struct<long:bigint,string:string>,"
        "tags:array<struct<long:bigint,string:string>>>>,"
        "b:struct<array:array<double>,object:struct<c:boolean>>>"
    )
    first_element_df = archive_df.orderBy("object_key").selectExpr(
        "inline(array(document.a[0].n))"
    )
    assert first_element_df.collect() == [(1, None), (None, "1")]
    assert sorted(spark.table(lake.name("document_archive_unreadable")).collect()) == [
        ("2",),
        ("3",),
    ]
    values_df = read_archived_values(reopen(lake).table("document_archive"))
    assert_same_rows(collect_rows(values_df), reference_values(inputs.path))


@pytest.mark.parametrize("limits", [{"max_fields": 60}, {"max_depth": 2}])
def test_archive_is_lossless_when_schema_limits_are_exceeded(spark, inputs, limits):
    rng = random.Random(1)
    keys = ["a", "a", "A", "", "a/b~0", "0", "[]", "long", "overflow", "é `'."]

    def generate_value(depth: int) -> object:
        shape = rng.randrange(3) if depth else 0
        if shape == 0:
            return rng.choice(
                [None, 1, "1", 1.0, -2.5e30, True, "\ufdd0", 2**63, -(2**63), ""]
            )
        children = [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        return (
            children if shape == 1 else {rng.choice(keys): child for child in children}
        )

    bodies = [{rng.choice(keys): generate_value(4)} for _ in range(150)] + [
        '{"a": {"x": 1}, "a": 1E2, "A": -0}'
    ]
    inputs.add(
        dimension_docs=[
            make_document_row(f"{index}", body) for index, body in enumerate(bodies)
        ]
    )
    values_df = archive_nested_documents(spark, inputs.path, **limits)
    assert_same_rows(collect_rows(values_df), reference_values(inputs.path))


def test_archive_preserves_very_deep_and_very_wide_documents(spark, inputs, lake):
    deep_doc = '{"a": [' * 40 + "1" + "]}" * 40
    wide_doc = {"w": {f"k{index}": index for index in range(3_000)}}
    bodies = [deep_doc, deep_doc, wide_doc, {}]
    inputs.add(
        dimension_docs=[
            make_document_row(f"{index}", body) for index, body in enumerate(bodies)
        ]
    )
    assert_same_rows(
        collect_rows(archive_nested_documents(spark, inputs.path, lake)),
        reference_values(inputs.path),
    )
    overflow_df = spark.table(lake.name("document_archive")).selectExpr(
        "document.w.overflow.k2999::int AS n"
    )
    assert overflow_df.dropna().collect() == [(2999,)]
