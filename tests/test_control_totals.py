"""Tests for control totals against a plain Python reference implementation. Malformed files are synthetic."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import NOON, csv_text, make_landing_file_row
from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from tests.stopping import stopping_at
from tests.test_landing import (
    record_to_dict,
    make_malformed_files,
    parse_bigint,
    split,
    write_files,
)
from trendlake.plans.control_totals import (
    STAGES,
    load_counted,
    load_with_control_totals,
)
from trendlake.sources.inputs import read_input
from trendlake.sources.ledger import Ledger

CATEGORY_ROW = {"category_id": 7, "category_title": "seven", "loaded_at": NOON}


def reference_control_totals(data_dir: str) -> list[dict]:
    titled_categories = query_duckdb_rows(
        "FROM video_categories WHERE category_title IS NOT NULL", data_dir
    )
    known_category_ids = {row["category_id"] for row in titled_categories} - {None}
    outcomes_by_load = {1: [], 2: []}
    files_sql = "SELECT *, if(landed_at < '2024-02-01', 1, 2) AS n FROM landing_files"
    for file in query_duckdb_rows(files_sql, data_dir):
        header, valid_records, n_malformed = split(file["csv_text"])
        outcomes_by_load[file["n"]] += [(0, 0)] * n_malformed
        for fields in (record_to_dict(header, record) for record in valid_records):
            category_id, views = (
                parse_bigint(fields.get(name, "").strip())
                for name in ("category_id", "views")
            )
            is_cleansed = bool(re.match("region=(ca|gb|us)/", file["object_key"]))
            outcomes_by_load[file["n"]].append(
                (
                    1
                    + is_cleansed
                    + (is_cleansed and category_id in known_category_ids),
                    views or 0,
                )
            )
    return [
        {
            "load_no": load_no,
            "stage": stage,
            "rows_in": sum(
                n_stages_passed >= stage_index for n_stages_passed, _ in outcomes
            ),
            "rows_out": sum(
                n_stages_passed > stage_index for n_stages_passed, _ in outcomes
            ),
            "rows_rejected": sum(
                n_stages_passed == stage_index for n_stages_passed, _ in outcomes
            ),
            "views_out": sum(
                views
                for n_stages_passed, views in outcomes
                if n_stages_passed > stage_index
            ),
        }
        for load_no, outcomes in outcomes_by_load.items()
        for stage_index, stage in enumerate(STAGES)
    ]


@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_totals_match_reference(spark, sample_data, empty_data, tables):
    data_dir = sample_data("sf0.01") if tables == "sample" else empty_data
    assert_same_rows(
        collect_rows(load_with_control_totals(spark, data_dir)),
        reference_control_totals(data_dir),
    )


def test_totals_are_committed_after_write_and_retries_are_idempotent(
    spark, inputs, lake, reopen
):
    files = [
        file | {"landed_at": NOON.replace(month=1 + i % 2)}
        for i, file in enumerate(make_malformed_files())
    ]
    inputs.add(landing_files=files, video_categories=[CATEGORY_ROW, CATEGORY_ROW])
    with stopping_at(DataFrameWriter, "save"):
        load_with_control_totals(spark, inputs.path, lake)
    assert lake.table("control_totals").stored() is None
    with stopping_at(Ledger, "record", after_calls=1):
        load_with_control_totals(spark, inputs.path, lake)
    lake = reopen(lake)
    expected = reference_control_totals(inputs.path)
    for _ in range(2):
        assert_same_rows(
            collect_rows(load_with_control_totals(spark, inputs.path, lake)), expected
        )
    n_loaded = sum(row["rows_out"] for row in expected if row["stage"] == "join")
    titles_df = spark.table(lake.name("controlled_warehouse")).select("category_title")
    assert n_loaded and titles_df.collect() == [("seven",)] * n_loaded
    assert spark.table(lake.name("rejected_records")).count() == sum(
        row["rows_rejected"] for row in expected
    )

    inputs.add(
        landing_files=[
            make_landing_file_row(
                "region=us/late.csv", csv_text(["category_id", "views"], [7, 5])
            )
        ]
    )
    third_load_df = load_with_control_totals(spark, inputs.path, lake).filter(
        "load_no = 3"
    )
    assert {row[2:] for row in third_load_df.collect()} == {(1, 1, 0, 5)}


def test_totals_for_files_on_disk_match_reference_regardless_of_size_and_name(
    spark, inputs, lake
):
    valid_csv = csv_text(
        ["category_id", "views"], *([7, views] for views in range(3_000))
    )
    unterminated_record = '7,"' + "never closed\n" * 80_000
    extra_files = {
        "region=us/_resent.csv": valid_csv,
        "region=gb/cut.csv": valid_csv + unterminated_record,
        "region=ca/a.csv.gz": valid_csv,
    }
    files = make_malformed_files() + [
        make_landing_file_row(key, text) for key, text in extra_files.items()
    ]
    # The reference cannot parse a 1 MB field, and the length of an unterminated field does not affect its totals.
    shortened_files = [
        file | {"csv_text": file["csv_text"].replace(unterminated_record, '7,"open')}
        for file in files
    ]
    inputs.add(landing_files=shortened_files, video_categories=[CATEGORY_ROW])
    expected = reference_control_totals(inputs.path)
    landing_dir = Path(inputs.path) / "landing_files"
    write_files(landing_dir, files)
    (landing_dir / "region=ca/a.csv.gz").write_bytes(gzip.compress(valid_csv.encode()))
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                load_with_control_totals(spark, inputs.path, lake, "9999-01-01")
            ),
            expected,
        )
    rejected_df = spark.table(lake.name("rejected_records")).filter(
        "object_key = 'region=gb/cut.csv'"
    )
    chunks = [row.record for row in rejected_df.orderBy("offset").collect()]
    assert len(chunks) > 1 and "".join(chunks) == unterminated_record


def test_load_reads_each_file_once(spark, inputs, lake):
    inputs.add(landing_files=make_malformed_files(), video_categories=[CATEGORY_ROW])
    files_df = read_input(spark, inputs.path, "landing_files")
    categories_df = read_input(spark, inputs.path, "video_categories")
    read_counter = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_counter.add(1)
        return text

    load_counted(
        files_df.withColumn("csv_text", F.udf(count_read)("csv_text")),
        categories_df,
        lake,
    )
    assert read_counter.value == len(make_malformed_files())
