"""Tests for the Bloom filter built from a batch's keys and the upserts that use it."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from tests.test_plans import get_final_plan
from trendlake.definitions import load_sql_definitions
from trendlake.jobs import JOBS
from trendlake.operators import key_filter
from trendlake.operators.key_filter import split_by_keys


@pytest.fixture
def full_filter(monkeypatch):
    """Shrink the filter to one word so a few dozen keys saturate it, as billions would at full size."""
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)


@pytest.mark.parametrize(
    ("n_keys", "max_share"), [(0, 0), (10**6, 0.0015), (10**7, 0.065)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, n_keys, max_share
):
    df = spark.range(-500_000, 500_000)
    candidates_df, unmatched_df = split_by_keys(
        df, spark.range(n_keys).select(F.col("id").cast("int"))
    )
    is_member = F.col("id").between(0, n_keys - 1)
    n_candidates, n_false_positives = candidates_df.agg(
        F.count("*"), F.count_if(~is_member)
    ).first()
    assert unmatched_df.agg(F.count("*"), F.count_if(is_member)).first() == (
        1_000_000 - n_candidates,
        0,
    )
    assert n_false_positives <= max_share * 500_000


def test_filter_matches_null_keys_and_does_not_shuffle_stored_rows(spark, lake):
    df = spark.createDataFrame(
        [("a", None), (None, None), ("b", 1)], "`a.b` string, n int"
    )
    candidates_df, unmatched_df = split_by_keys(
        lake.table("t").write(df), df.filter("n IS NULL")
    )
    assert (candidates_df.count(), unmatched_df.collect()) == (2, [("b", 1)])
    assert "Exchange" not in get_final_plan(unmatched_df).split("FileScan")[0]


def test_upsert_with_saturated_filter_updates_only_matching_keys(
    spark, lake, full_filter
):
    def make_batch(step: int, state: str):
        region = F.when(F.col("id") % 2 == 0, "us").otherwise("ca")
        return spark.range(0, 3_000, step).withColumns(
            {"state": F.lit(state), "region": region}
        )

    table = lake.table("t", ["region"])
    files_before = table.write(make_batch(1, "old")).inputFiles()
    merged_df = table.upsert(make_batch(4, "new"), ["region", "id"])
    expected = [(n, "old" if n % 4 else "new") for n in range(3_000)]
    assert sorted(merged_df.select("id", "state").collect()) == expected
    assert set(files_before) & set(merged_df.inputFiles()) == {
        file for file in files_before if "region=ca" in file
    }


@pytest.mark.parametrize("name", ["upsert_statistics", "upsert_category_dimension"])
def test_upsert_jobs_match_reference_sql_with_saturated_filter(
    spark, odd_data, full_filter, name
):
    assert_same_rows(
        collect_rows(JOBS[name](spark, odd_data)),
        query_duckdb_rows(load_sql_definitions()[name], odd_data),
    )
