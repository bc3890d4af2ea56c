"""Test the bucketed star schema warehouse: stable keys, idempotent loads and shuffle-free joins."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import NOON, raw_row, snapshot
from tests.comparing import assert_same_rows, query_duckdb_rows, collect_rows
from tests.stopping import stopping_at
from tests.test_plans import get_final_plan
from trendlake.definitions import load_sql_definitions
from trendlake.operators.segments import with_row_number
from trendlake.plans.publishing import compact_table
from trendlake.plans.star import (
    PROFILE_COLUMNS,
    Star,
    compute_bucket_count,
    load_star_warehouse,
)
from trendlake.session import session_setting
from trendlake.sources.bucketed import BucketedTable, resolve_bucketed_table
from trendlake.sources.formats import BucketSpec
from trendlake.sources.lake import Lake


@pytest.fixture(scope="module")
def loaded(spark, odd_data):
    """Return a lake whose second load failed before writing facts and was rerun with a different bucket count."""
    lake = Lake.scratch(spark)
    with stopping_at(BucketedTable, "_save", after_calls=3):
        load_star_warehouse(spark, odd_data, lake, n_buckets=16)
    lake = Lake(spark, lake.root, f"{lake.database}_again")
    load_star_warehouse(spark, odd_data, lake, n_buckets=4)
    return lake


@pytest.fixture
def no_broadcasts(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def test_rerun_is_idempotent_and_join_needs_no_shuffle(
    spark, odd_data, loaded, no_broadcasts
):
    snapshots_df = load_star_warehouse(spark, odd_data, loaded)
    assert "Exchange" not in get_final_plan(snapshots_df)
    assert_same_rows(
        collect_rows(snapshots_df),
        query_duckdb_rows(load_sql_definitions()["load_star_warehouse"], odd_data),
    )


def test_profiles_are_deduplicated_and_facts_exclude_profile_columns(odd_data, loaded):
    star = Star.of(loaded, 4)
    profiles_df = star.profiles.read()
    assert (
        profiles_df.count()
        == profiles_df.select("video_id", *PROFILE_COLUMNS).distinct().count()
    )
    assert not set(star.facts.read().columns) & set(PROFILE_COLUMNS)
    raw_query = "FROM raw_statistics WHERE region IN ('ca', 'gb', 'us')"
    input_count = len(
        query_duckdb_rows("FROM video_statistics", odd_data)
        + query_duckdb_rows(raw_query, odd_data)
    )
    assert star.facts.read().count() + star.unkeyed.read().count() == input_count


def test_profile_lookup_does_not_shuffle_stored_profiles(spark, loaded, no_broadcasts):
    incoming_df = spark.range(50).select(F.concat(F.lit("v"), "id").alias("video_id"))
    plan = get_final_plan(Star.of(loaded, 4).known_profiles(incoming_df))
    assert "Bucketed: true" in plan and "Exchange" not in plan.split("FileScan")[0]


def test_skewed_video_falls_back_to_shuffle_join(loaded, no_broadcasts):
    star = Star.of(loaded, 4)
    shuffled_df = star.snapshots(max_pairs=100)
    assert "Exchange" in get_final_plan(shuffled_df)
    assert_same_rows(collect_rows(shuffled_df), collect_rows(star.snapshots()))


def test_later_loads_keep_profile_keys_stable_and_compaction_preserves_buckets(
    spark, inputs, lake, no_broadcasts
):
    def load_and_count_keys(load_no: int) -> Counter:
        snapshots_df = load_star_warehouse(spark, inputs.path, lake, load_no=load_no)
        return Counter(
            map(tuple, snapshots_df.select("load_no", "title", "profile_no").collect())
        )

    inputs.add(
        video_statistics=[snapshot(title="b"), snapshot()],
        raw_statistics=[raw_row(title="b")],
    )
    initial_keys = load_and_count_keys(2)
    initial_files = set(Star.of(lake, 8).profiles.read().inputFiles())
    assert initial_keys == Counter([(1, None, 1), (1, "b", 2), (2, "b", 2)])
    inputs.add(raw_statistics=[raw_row(title="", landed_at=NOON - timedelta(9))])
    updated_keys = load_and_count_keys(3)
    assert updated_keys == Counter([*initial_keys, (3, "", 3), (3, "b", 2)])
    assert initial_files < set(Star.of(lake, 8).profiles.read().inputFiles())
    compact_table(spark, lake, "snapshot_facts")
    assert (
        load_and_count_keys(3) == updated_keys
        and len(Star.of(lake, 8).facts.load_ids()) == 2
    )


def test_resolve_bucketed_table_rejects_unbucketed_files(spark, lake):
    lake.table("plain").write(spark.range(3))
    with pytest.raises(ValueError, match="without buckets"):
        resolve_bucketed_table(lake.table("plain"), BucketSpec("id", 4, ["id"]))


def test_bucket_count_scales_with_row_count():
    assert [compute_bucket_count(n_rows) for n_rows in (0, 10**9, 10**11)] == [
        8,
        128,
        16_384,
    ]


def test_segmented_row_number_matches_window_function_for_large_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabbc"), rng.choice([None, *range(50)])) for _ in range(900)
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_same_rows(
        collect_rows(with_row_number(df, "key", ["value"], "place", max_rows=120)),
        collect_rows(expected_df),
    )
