"""Test release-based publishing: consistent reads, immutable data files, rollback and failure recovery."""

import pytest

from tests.building import raw_row, snapshot
from tests.comparing import (
    assert_same_rows,
    query_duckdb_rows,
    to_local_path,
    collect_rows,
)
from tests.stopping import stopping_at
from trendlake.definitions import load_sql_definitions
from trendlake.plans.publishing import write_with_modes
from trendlake.plans.releasing import (
    publish_checked_release,
    released_statistics,
    restore_release,
)
from trendlake.sources import catalog
from trendlake.sources.releases import LAYER_COLUMN, ReleasedTable
from trendlake.sources.storage import Storage

# Expected video IDs (one character each) by day of January for each release.
FIRST_RELEASE = {1: "a", 2: "ab", 3: "a", 4: "a"}
SECOND_RELEASE = {1: "a", 2: "ab", 3: "xy", 4: "x", 5: "x"}


@pytest.fixture
def data_dir(inputs):
    def make_rows(make_row, videos_by_day: dict[int, str]) -> list[dict]:
        dated_rows = [
            make_row(video, f"24.0{day}.01")
            for day, videos in videos_by_day.items()
            for video in videos
        ]
        return [*dated_rows, make_row("undated", "")]

    raw_rows = make_rows(raw_row, {2: "xx", 3: "xy", 4: "x", 5: "x"})
    return inputs.add(
        video_statistics=make_rows(snapshot, FIRST_RELEASE), raw_statistics=raw_rows
    )


def read_videos_by_day(lake, table_name: str = "released_statistics") -> dict[int, str]:
    video_ids_expr = "array_join(sort_array(collect_list(video_id)), '')"
    daily_df = lake.spark.sql(
        f"SELECT day(snapshot_date), {video_ids_expr} FROM {lake.name(table_name)} GROUP BY 1"
    )
    return dict(daily_df.collect())


def stat_data_files(lake) -> dict:
    files = to_local_path(lake.root).glob("released_statistics/data/**/*.parquet")
    return {file: (file.stat().st_ino, file.stat().st_mtime_ns) for file in files}


def test_publish_swaps_each_partition_atomically_without_moving_files(
    spark, data_dir, lake, monkeypatch
):
    reads = []
    file_stats = {}
    original_point_partition_at = catalog.point_partition_at

    def spy(*args):
        reads.append(read_videos_by_day(lake))
        file_stats.update(stat_data_files(lake))
        original_point_partition_at(*args)

    monkeypatch.setattr(catalog, "point_partition_at", spy)
    partitions = (
        publish_checked_release(spark, data_dir, lake)
        .orderBy("snapshot_date")
        .collect()
    )
    assert [row.action for row in partitions] == [
        "kept",
        "held",
        "replaced",
        "replaced",
        "added",
    ]
    assert len(reads) == 2 and all(
        read[day] in (FIRST_RELEASE[day], SECOND_RELEASE[day])
        for read in reads
        for day in FIRST_RELEASE
    )
    assert (
        read_videos_by_day(lake),
        read_videos_by_day(lake, "released_statistics_release_1"),
    ) == (SECOND_RELEASE, FIRST_RELEASE)
    unreleased_rows = (
        spark.table(lake.name("unreleased_statistics"))
        .select("video_id", "reason")
        .collect()
    )
    assert (
        sorted(unreleased_rows)
        == [("undated", "undated")] * 2 + [("x", "fewer_videos")] * 2
    )

    restore_release(spark, lake, 1)
    publish_checked_release(spark, data_dir, lake)
    assert read_videos_by_day(lake) == FIRST_RELEASE
    restore_release(spark, lake, 2)
    assert (
        read_videos_by_day(lake) == SECOND_RELEASE
        and stat_data_files(lake) == file_stats
    )
    with pytest.raises(ValueError, match="no release 7"):
        restore_release(spark, lake, 7)


@pytest.mark.parametrize(
    ("owner", "step", "forgets_catalog"),
    [
        (ReleasedTable, "_go_live", False),
        (catalog, "point_partition_at", False),
        (catalog, "point_partition_at", True),
    ],
)
def test_rerun_after_failure_produces_same_two_releases(
    spark, data_dir, lake, reopen, owner, step, forgets_catalog
):
    with stopping_at(owner, step, after_calls=1):
        publish_checked_release(spark, data_dir, lake)
    assert read_videos_by_day(lake) == FIRST_RELEASE or owner is catalog
    lake = reopen(lake) if forgets_catalog else lake
    partitions = collect_rows(publish_checked_release(spark, data_dir, lake))
    assert_same_rows(
        partitions,
        query_duckdb_rows(load_sql_definitions()["publish_checked_release"], data_dir),
    )
    assert (
        released_statistics(lake).releases() == [1, 2]
        and read_videos_by_day(lake) == SECOND_RELEASE
    )


def test_rejects_release_with_duplicate_partition_or_incompatible_schema(spark, lake):
    table = ReleasedTable(lake, "t", ["part"])
    df = spark.sql("SELECT 1 AS n, 'a b/%é' AS part")
    staged_df = table.stage(df).select("folder")
    table.publish(1, staged_df, df.schema)
    with pytest.raises(ValueError, match="twice"):
        table.publish(2, staged_df.union(table.stage(df).select("folder")), df.schema)
    with pytest.raises(TypeError, match="is int, not string"):
        table.publish(2, staged_df, df.withColumn("n", df.part).schema)
    assert table.releases() == [1] and table.read().collect() == df.collect()


def make_videos_df(spark, *rows: tuple[str | None, str]):
    return spark.createDataFrame(list(rows), "region string, video_id string")


def read_videos_by_region(table: ReleasedTable, spark) -> dict[str | None, str]:
    video_ids_expr = "array_join(sort_array(collect_list(video_id)), '')"
    return dict(
        spark.sql(
            f"SELECT region, {video_ids_expr} FROM {table.name} GROUP BY 1"
        ).collect()
    )


def test_all_write_modes_update_each_region_atomically(spark, lake, monkeypatch):
    table = ReleasedTable(lake, "released_statistics", ["region", LAYER_COLUMN])
    reads = []
    table.write(make_videos_df(spark, ("us", "a"), ("gb", "b"), (None, "c")))
    file_stats = stat_data_files(lake)

    def spy_on(function_name: str) -> None:
        original = getattr(catalog, function_name)

        def spy(*args):
            original(*args)
            reads.append(read_videos_by_region(table, spark))

        monkeypatch.setattr(catalog, function_name, spy)

    for function_name in (
        "add_partitions_at",
        "change_partitions",
        "point_partition_at",
    ):
        spy_on(function_name)
    table.write(make_videos_df(spark, ("us", "a"), ("", "d"), ("ca", "e")))
    after_append = reads[-1]
    assert after_append == {"us": "aa", "gb": "b", None: "cd", "ca": "e"}
    table.write(make_videos_df(spark, ("us", "x"), (None, "y")), "overwrite_partitions")
    assert reads[-1] == {"us": "x", "gb": "b", None: "y", "ca": "e"}
    table.restore(2)
    assert reads[-1] == after_append
    table.write(make_videos_df(spark, ("us", "z")), "overwrite")
    assert reads[-1] == {"us": "z"}
    assert {read["us"] for read in reads} == {"a", "aa", "x", "z"}
    assert file_stats.items() < stat_data_files(lake).items()


@pytest.mark.parametrize(
    ("owner", "step"), [(ReleasedTable, "_go_live"), (catalog, "add_partitions_at")]
)
def test_append_with_release_number_is_idempotent_after_failure(
    spark, lake, owner, step
):
    table = ReleasedTable(lake, "t", [LAYER_COLUMN])
    table.write(make_videos_df(spark, ("us", "a")))
    with stopping_at(owner, step):
        table.write(make_videos_df(spark, ("us", "b")), release=2)
    for _ in range(2):
        table.write(make_videos_df(spark, ("us", "b")), release=2)
    assert read_videos_by_region(table, spark) == {"us": "ab"}
    assert table.write(make_videos_df(spark), "overwrite_partitions").count() == 2
    assert table.write(make_videos_df(spark), "overwrite").count() == 0


def test_write_modes_do_not_rename_files(spark, odd_data, monkeypatch):
    monkeypatch.delattr(Storage, "move")
    expected = query_duckdb_rows(load_sql_definitions()["write_with_modes"], odd_data)
    assert_same_rows(collect_rows(write_with_modes(spark, odd_data)), expected)
