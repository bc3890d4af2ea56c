"""Tests of column expressions against plain Python reference results. Malformed inputs are synthetic."""

import json
import re
from datetime import date, datetime
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from trendlake.functions import casts, dates, keys, text
from trendlake.functions.json import json_type_name, json_scalar, json_string, json_text
from trendlake.operators.documents import parse_documents


def make_text_df(spark, texts):
    table = pa.table(
        {"position": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def collect_values(df, column):
    rows = collect_rows(df.select("position", column.alias("value")))
    return [row["value"] for row in sorted(rows, key=lambda row: row["position"])]


def apply_to_texts(spark, function, texts):
    return collect_values(make_text_df(spark, texts), function(F.col("text")))


def assert_outputs(spark, function, cases):
    assert dict(zip(cases, apply_to_texts(spark, function, list(cases)))) == cases


def text_list_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=7).map("".join), min_size=150
    )


@given(
    text_list_strategy(
        *"0179+- \t\n\x0b\x00\x1f.,eL٧\xa0",
        "9223372036854775807",
        "9223372036854775808",
    )
)
def test_to_bigint_accepts_only_signed_ascii_digits_within_64_bits(spark, texts):
    def reference_to_bigint(value):
        match = re.fullmatch(r"\s*([+-]?\d+)\s*", value, re.ASCII)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    assert apply_to_texts(spark, casts.to_bigint, texts) == [
        reference_to_bigint(value) for value in texts
    ]


def test_to_boolean_accepts_only_true_and_false(spark):
    valid = {"True": True, " fAlSe\r\n": False}
    invalid = dict.fromkeys(
        ["t", "yes", "1", "0", "", "true\x00", "\xa0true", "falſe", None]
    )
    assert_outputs(spark, casts.to_boolean, valid | invalid)


def test_trending_date_uses_year_day_month_format(spark):
    valid = {
        "24.05.01": date(2024, 1, 5),
        "24.29.02": date(2024, 2, 29),
        "99.31.12": date(2099, 12, 31),
    }
    invalid = [
        "23.29.02",
        "24.01.13",
        "24.00.01",
        "24.5.1",
        "24.05.01 ",
        "24.05.01\n",
        "24-05-01",
        None,
    ]
    assert_outputs(spark, dates.parse_trending_date, valid | dict.fromkeys(invalid))
    round_tripped = apply_to_texts(
        spark,
        lambda col: dates.format_trending_date(dates.parse_trending_date(col)),
        [*valid],
    )
    assert round_tripped == list(valid)


def test_parse_publish_time_requires_strict_iso_8601_utc(spark):
    valid = {
        "2024-01-05T06:07:08Z": datetime(2024, 1, 5, 6, 7, 8),
        "2024-03-10T02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250_000),
    }
    invalid = [
        "2024-01-05",
        "2024-01-05T24:00:00Z",
        "2024-01-05T23:59:60Z",
        "2024-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2024-01-05T06:07:08.Z",
        "2024-01-05T06:07:08.1234567Z",
        "2024-01-05T06:07:08+00:00",
    ]
    assert_outputs(spark, dates.parse_publish_time, valid | dict.fromkeys(invalid))


def test_format_period_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="week"):
        dates.format_period(F.current_date(), "week")


def test_clean_text_removes_only_line_feeds_and_quotes(spark):
    assert_outputs(
        spark, text.clean_text, {'a\n"b"\r,c\\': "ab\r,c\\", " \t ": " \t ", None: None}
    )


@given(
    text_list_strategy(
        "a", "B", " ", "|", "[none]", "[NONE]", "É", "Σ", "İ", "\t", "\r"
    )
)
def test_split_tags_trims_and_lowercases(spark, texts):
    def reference_split_tags(value):
        tags = (tag.strip(" ").lower() for tag in value.split("|"))
        return [tag for tag in tags if tag not in ("", "[none]")]

    assert apply_to_texts(spark, text.split_tags, texts) == list(
        map(reference_split_tags, texts)
    )


def test_landing_key_encodes_region_and_run_time(spark):
    def build_us_key(run_time):
        return keys.build_landing_key(F.lit("US"), run_time.cast("timestamp_ntz"))

    cases = {
        "2024-01-05 06:07:08.9": "region=us/240105060708_US_videos.csv",
        "2024-03-10 02:30:00": "region=us/240310023000_US_videos.csv",
    }
    assert_outputs(spark, build_us_key, cases)
    run_times = {
        "region=us/240310023000_US_videos.csv": datetime(2024, 3, 10, 2, 30),
        "region=us/240105240000_US_videos.csv": None,
        "region=us/240105060760_US_videos.csv": None,
        "240105060708_/videos.csv": None,
    }
    assert_outputs(spark, keys.key_run_time, run_times)


@given(
    text_list_strategy(
        *"%+a2é",
        "%2B",
        "%25",
        "%C3",
        "%a9",
        "%E2",
        "%82",
        "%F0",
        "%9F",
        "%ED",
        "%A0",
        "%-1",
    )
)
def test_decode_object_key_matches_unquote_plus(spark, texts):
    assert apply_to_texts(spark, keys.decode_object_key, texts) == list(
        map(unquote_plus, texts)
    )


def apply_to_json(spark, function, bodies):
    documents_df = parse_documents(
        make_text_df(spark, bodies), F.col("text"), "struct<a: variant>", "doc"
    )
    return dict(zip(bodies, collect_values(documents_df, function(F.col("doc")))))


def test_parse_documents_requires_exactly_one_json_object(spark):
    valid = ["{}", ' \n{"a": 1}\r\n', '{"a": "]}"}', '{"a": 1.50}']
    invalid = [
        "",
        "[]",
        '[{"a": 1}]',
        "1",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        "{1.5: 2}",
    ]
    invalid += [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1',
        None,
    ]
    invalid += ['{"a": 1},1] junk', '{"a": 1},0]', '{"a": 1},null]']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply_to_json(spark, lambda doc: doc.isNotNull(), list(expected)) == expected


@pytest.mark.parametrize(
    ("written", "kind", "scalar"),
    [
        (["7", "-0", "-9223372036854775808"], "long", str),
        (
            [
                "1.50",
                "1000.0",
                "1e3",
                "-2E-7",
                "12345678.5",
                "9223372036854775808",
                "9" * 50,
            ],
            "double",
            str,
        ),
        (["true", "false"], "boolean", str),
        (
            ['"1"', '""', '"{\\"x\\": 1.50}"', '"[1.0,2]"', '"\\\\"', '" \\u00e9"'],
            "string",
            json.loads,
        ),
        (['"\ufdd01.50"', '"\\uFDD0\\ufdd0"', '"\ufdd0"'], "string", json.loads),
        (["null"], "null", json.loads),
        (["[]", "[1.50]", '["\ufdd01",-0,"\\"\ufdd02"]'], "array", lambda _: None),
        (["{}", '{"b":2.0}', '{"\ufdd01":"\ufdd0"}'], "object", lambda _: None),
    ],
)
def test_json_values_preserve_type_and_literal_text(spark, written, kind, scalar):
    def apply_accessors(doc):
        value = doc["a"]
        return F.array(
            json_type_name(value),
            json_scalar(value),
            json_string(value),
            json_text(value),
        )

    bodies = [
        f'{{"before": "x\\", 1.0]", "n": 3, "a": {value}, "after": [2.50]}}'
        for value in written
    ]
    is_nested = kind in ("array", "object")
    expected = [
        [
            kind,
            scalar(v),
            scalar(v) if kind == "string" else None,
            v if is_nested else scalar(v),
        ]
        for v in written
    ]
    assert list(apply_to_json(spark, apply_accessors, bodies).values()) == expected


def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert list(
        apply_to_json(
            default_session, lambda doc: json_scalar(doc["a"]), ['{"a": 1, "a": 2}']
        ).values()
    ) == ["2"]


def test_long_strings_do_not_cause_stack_overflow(spark):
    long_text = 'word \\"quoted\\" 1.0, ' * 50_000
    body = f'{{"b": "{long_text}", "a": 1.0}}'
    assert (
        apply_to_json(spark, lambda doc: json_scalar(doc["a"]), [body])[body] == "1.0"
    )
