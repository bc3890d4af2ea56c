"""Tests for table writes, overwrites, upserts and compaction, including recovery from job failures."""

import re
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import snapshot
from tests.comparing import (
    assert_same_rows,
    query_duckdb_rows,
    to_local_path,
    collect_rows,
)
from tests.measuring import measure_max_task_shuffle_rows, measure_rows_scanned
from tests.stopping import SimulatedJobFailure, stopping_at
from trendlake.definitions import load_sql_definitions
from trendlake.plans.publishing import (
    compact,
    compact_table,
    write_manifest,
    write_with_modes,
)
from trendlake.plans.retention import list_superseded
from trendlake.session import (
    Steps,
    broadcast_if_small,
    create_literal_df,
    materialize,
    get_checkpoint_dir,
)
from trendlake.sources.formats import JSON, LANDING_CSV, PARQUET
from trendlake.sources.lake import Lake
from trendlake.sources.storage import Storage
from trendlake.sources.table import LOAD_ID, Table


@pytest.fixture
def rows(spark):
    """Return a factory that builds a (`region`, `n`) DataFrame from tokens such as 'us1 ca2'."""

    def build_df(tokens: str):
        values = [
            {"region": token[:-1], "n": int(token[-1])} for token in tokens.split()
        ]
        return create_literal_df(spark, values, "region string, n int")

    return build_df


def words(df) -> str:
    return " ".join(sorted(f"{row['region']}{row['n']}" for row in collect_rows(df)))


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", "ca2 gb4 us1 us3"),
        ("overwrite", "gb4 us3"),
        ("overwrite_partitions", "ca2 gb4 us3"),
    ],
)
def test_write_modes(spark, lake, rows, mode, expected):
    table = lake.table("t", ["region"])
    table.write(rows("us1 ca2"))
    assert words(table.write(rows("us3 gb4"), mode)) == expected
    assert words(spark.table(table.name)) == expected
    assert words(spark.read.parquet(table.path)) == expected


def test_unknown_write_mode_raises_before_writing(spark, lake, rows, odd_data):
    with pytest.raises(ValueError, match="Unknown write mode 'upsert'"):
        lake.table("t").write(rows("us1"), "upsert")
    with pytest.raises(ValueError, match="Unknown write mode"):
        write_with_modes(spark, odd_data, lake, modes=["append", "upsert"])
    assert not Storage(spark, lake.root).entries()


def test_append_allows_new_columns_but_rejects_type_changes(lake, rows):
    table = lake.table("t", ["region"])
    table.write(rows("us1"))
    evolved_df = table.write(rows("us2").withColumn("extra", F.lit("x")))
    assert {row["n"]: row["extra"] for row in collect_rows(evolved_df)} == {
        1: None,
        2: "x",
    }
    string_typed_df = rows("us3").withColumn("n", F.col("n").cast("string"))
    with pytest.raises(TypeError, match="is int, not string"):
        table.write(string_typed_df)
    assert table.write(string_typed_df, "overwrite").dtypes == [
        ("n", "string"),
        ("region", "string"),
    ]


def test_table_is_readable_after_catalog_reset(lake, rows, reopen):
    lake.table("t", ["region"]).write(rows("011 2"))
    lake.table("t", ["region"]).write(rows("023").withColumn("extra", F.lit(True)))
    reloaded_df = reopen(lake).table("t", ["region"]).read()
    assert words(reloaded_df) == "011 023 2"
    assert "extra" in reloaded_df.columns


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON, LANDING_CSV], ids=lambda fmt: fmt.source
)
@pytest.mark.parametrize("partition_by", [(), ("region", LOAD_ID)])
def test_stored_table_detects_partitioning_and_file_format(
    lake, rows, reopen, file_format, partition_by
):
    lake.table("t", partition_by, file_format).write(
        rows("us1").withColumn(LOAD_ID, F.lit("a"))
    )
    table = reopen(lake).stored_table("t")
    assert (table.partition_by, table.file_format, words(table.read())) == (
        partition_by,
        file_format,
        "us1",
    )
    with pytest.raises(FileNotFoundError):
        lake.stored_table("never_written")


def test_database_cannot_be_shared_by_two_lakes(spark, tmp_path):
    for _ in range(2):
        Lake(spark, str(tmp_path / "a b%é"), "one_lake")
    with pytest.raises(ValueError, match="lies at"):
        Lake(spark, str(tmp_path / "other"), "one_lake")


def test_rerunning_a_load_overwrites_its_previous_rows(lake, rows):
    table = lake.table("t", ["region", LOAD_ID])
    for load_id, batch in [("a", "us1"), ("b", "us2 gb5"), ("b", "us2 c=a3 4")]:
        stored_df = table.add(rows(batch), load_id)
    assert words(stored_df) == "4 c=a3 us1 us2"
    assert lake.spark.sql(f"SHOW PARTITIONS {table.name}").count() == 4
    with pytest.raises(ValueError, match="not made of letters"):
        table.add(rows("us1"), "../a")
    with pytest.raises(ValueError, match="not partitioned by load_id"):
        lake.table("plain").add(rows("us1"), "a")


def test_upsert_rewrites_only_affected_partitions(lake, rows):
    table = lake.table("t", ["region"])
    files_before = table.write(rows("us1 us2 ca1")).inputFiles()
    merged_df = table.upsert(rows("us2 us3"), ["region", "n"])
    assert words(merged_df) == "ca1 us1 us2 us3"
    assert set(files_before) & set(merged_df.inputFiles()) == {
        file for file in files_before if "region=ca" in file
    }


def test_affected_partitions_are_pruned_with_in_predicates(lake, rows):
    table = lake.table("t", ["region", LOAD_ID])
    for load_id in "ab":
        table.add(rows("us1 ca2 gb3 4"), load_id)
    updates_df = rows("us1 ca2").withColumn(
        LOAD_ID, F.when(F.col("n") == 1, "a").otherwise("b")
    )
    affected_df = table.touched_by(updates_df)
    assert words(affected_df) == "ca2 us1"
    assert re.search(
        r"region#\d+ IN \(ca,us\)",
        affected_df._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert words(table.touched_by(rows("gb1 1"))) == "4 4 gb3 gb3"
    assert table.touched_by(rows("")).isEmpty()


def test_failed_write_or_check_preserves_existing_rows(lake, rows):
    def fail_check(_):
        raise SimulatedJobFailure

    table = lake.table("t", ["region"])
    table.write(rows("us1"))
    with pytest.raises(Exception, match="lost"):
        table.write(
            rows("us2").withColumn("n", F.raise_error("lost").cast("int")), "overwrite"
        )
    with pytest.raises(SimulatedJobFailure):
        table.write(rows("us2"), "overwrite", check=fail_check)
    assert words(table.read()) == "us1"


@pytest.mark.parametrize(
    ("mode", "n_moves"),
    [*product(["overwrite"], range(4)), *product(["overwrite_partitions"], range(6))],
)
def test_overwrite_interrupted_at_any_move_loses_no_data(
    lake, rows, reopen, mode, n_moves
):
    lake.table("t", ["region"]).write(rows("us1 ca2"))
    with stopping_at(Storage, "move", after_calls=n_moves):
        lake.table("t", ["region"]).write(rows("us3 ca4"), mode)

    table = reopen(lake).stored_table("t")
    if n_moves:
        with pytest.raises(RuntimeError, match="being replaced"):
            table.read()
    assert words(table.stored()) == ("ca4 us3" if n_moves else "ca2 us1")


def test_overwrite_uses_four_moves_regardless_of_file_count(spark, lake, monkeypatch):
    table = lake.table("t")
    move_calls = []
    original_move = Storage.move
    table.write(spark.range(0, 30, 1, 30))
    old_bytes = sum(
        file.stat().st_size for file in to_local_path(table.path).glob("*.parquet")
    )
    monkeypatch.setattr(
        Storage, "move", lambda *args: (move_calls.append(args), original_move(*args))
    )
    assert table.write(spark.range(0, 20, 1, 20), "overwrite").count() == 20
    assert len(move_calls) == 4
    (superseded,) = list_superseded(spark, lake).collect()
    assert (
        superseded.table_name == "t"
        and superseded.n_bytes >= old_bytes
        and to_local_path(superseded.folder).is_dir()
    )


def test_compaction_merges_numbered_loads_except_the_latest(spark, lake, rows):
    table = lake.table("t", ["region", LOAD_ID])
    for load_id, batch in {
        "01": "us1 ca2",
        "02": "us3",
        "03": "us4",
        "04": "us5",
        "named": "us6",
    }.items():
        table.add(rows(batch), load_id)
    compact_table(spark, lake, "t")
    assert table.load_ids() == ["03", "04", "named"]
    assert words(table.add(rows("us5"), "04")) == "ca2 us1 us3 us4 us5 us6"


def test_manifest_matches_files_on_disk(spark, lake, sample_data):
    summary = collect_rows(write_manifest(spark, sample_data("sf0.01"), lake))
    table_dir = to_local_path(lake.table("published_statistics").path)
    file_sizes = {
        file: file.stat().st_size for file in table_dir.glob("region=*/*.parquet")
    }
    manifest = collect_rows(lake.table("published_statistics_manifest").read())
    assert {
        to_local_path(entry["file_path"]): entry["n_bytes"] for entry in manifest
    } == file_sizes
    assert sum(row.pop("n_bytes") for row in summary) == sum(file_sizes.values())
    assert sum(row.pop("n_files") for row in summary) == len(file_sizes)
    assert_same_rows(
        summary,
        query_duckdb_rows(
            load_sql_definitions()["published_totals"], sample_data("sf0.01")
        ),
    )


def test_published_rows_are_unchanged(spark, lake, odd_data):
    write_manifest(spark, odd_data, lake)
    published_df = lake.table("published_statistics", ["region"]).read()
    assert_same_rows(
        collect_rows(published_df), query_duckdb_rows("FROM video_statistics", odd_data)
    )


@pytest.fixture
def fragmented(lake, spark):
    """Return a table where partition 'us' has twelve files of 2,000 rows, '' has three files and 'ca' one."""
    table = lake.table("t", ["region"])
    for region, n_files, n_rows in [("us", 12, 24_000), ("", 3, 30), ("ca", 1, 5)]:
        ids_df = spark.range(0, n_rows, 1, n_files)
        values_df = ids_df.select(
            F.nullif(F.xxhash64(F.col("id") % 9_000), F.xxhash64(F.lit(0))).alias("n")
        )
        table.write(values_df.withColumn("region", F.lit(region)), rebalance=False)
    return table


def test_compaction_preserves_rows_and_skips_compact_partitions(
    spark, lake, fragmented
):
    rows_before = collect_rows(fragmented.read())
    already_compact_files = [
        file for file in fragmented.read().inputFiles() if "region=ca" in file
    ]
    report = collect_rows(compact_table(spark, lake, "t"))
    assert {
        row["region"]: (row["files_before"], row["files_after"]) for row in report
    } == {
        "us": (12, 1),
        "": (3, 1),
        "ca": (1, 1),
    }
    assert_same_rows(collect_rows(fragmented.read()), rows_before)
    assert set(already_compact_files) < set(fragmented.read().inputFiles())


def test_compaction_scans_only_to_plan_rewrite_and_verify(spark, fragmented):
    assert (
        measure_rows_scanned(spark, lambda: compact(fragmented).collect()) // 24_000
        == 3
    )
    assert (
        measure_rows_scanned(spark, lambda: compact(fragmented).collect()) // 24_000
        == 1
    )


def test_compaction_computes_null_and_distinct_counts_without_extra_scan(
    spark, fragmented
):
    measures = [
        F.count_distinct("n").alias("n_values"),
        F.count_if(F.isnull("n")).alias("n_nulls"),
    ]
    expected = collect_rows(
        fragmented.read().groupBy("region").agg(F.count("*").alias("n_rows"), *measures)
    )

    def compact_and_verify() -> None:
        report_df = compact(fragmented, measures=measures).drop("files_before")
        assert_same_rows(
            collect_rows(report_df), [{**row, "files_after": 1} for row in expected]
        )

    assert measure_rows_scanned(spark, compact_and_verify) // 24_000 == 3
    assert measure_rows_scanned(spark, compact_and_verify) // 24_000 == 2


def test_compaction_reports_actual_file_counts(fragmented):
    def compact_and_verify(files_before: dict[str, int]) -> dict[str, int]:
        report_df = compact(fragmented, file_bytes=50_000)
        files_after = dict(fragmented.manifest().groupBy("region").count().collect())
        assert report_df.columns == ["region", "n_rows", "files_before", "files_after"]
        assert sorted(report_df.collect()) == [
            (region, n_rows, files_before[region], files_after[region])
            for region, n_rows in [("", 30), ("ca", 5), ("us", 24_000)]
        ]
        return files_after

    compact_and_verify(compact_and_verify({"": 3, "ca": 1, "us": 12}))


def test_compaction_splits_a_large_partition(fragmented):
    report = {
        row["region"]: row
        for row in collect_rows(compact(fragmented, file_bytes=50_000))
    }
    assert 1 < report["us"]["files_after"] <= 5
    assert fragmented.read().count() == 24_035


def test_compaction_uses_one_task_per_output_file(spark, lake):
    table = lake.table("t", ["region"])
    df = spark.range(0, 20_000, 1, 2).withColumn(
        "region", F.format_string("r%d", F.col("id") % 20)
    )
    table.write(df, rebalance=False)
    assert measure_max_task_shuffle_rows(spark, lambda: compact(table)) == 1_000
    assert len(table.read().inputFiles()) == 20


def test_compaction_splits_highly_compressed_data_unless_files_are_small(spark, lake):
    df = spark.range(0, 4_000, 1, 8).withColumns(
        {"text": F.lit("x" * 900), "region": F.lit("us")}
    )
    table = lake.table("t", ["region"])
    table.write(df, rebalance=False)
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: compact(table, 1_000_000, unsplit_bytes=1_000)
        )
        < 1_200
    )
    assert compact(table, 1_000_000).select(
        "files_before", "files_after"
    ).collect() == [(4, 1)]
    assert_same_rows(collect_rows(table.read()), collect_rows(df))


def test_compaction_aborts_on_row_count_mismatch(fragmented, monkeypatch):
    files_before = sorted(fragmented.read().inputFiles())
    original_save = Table._save
    monkeypatch.setattr(
        Table, "_save", lambda self, df, path: original_save(self, df.limit(10), path)
    )
    with pytest.raises(RuntimeError, match="changed its row counts"):
        compact(fragmented)
    assert sorted(fragmented.read().inputFiles()) == files_before


def test_materialize_writes_to_checkpoint_dir(spark, inputs):
    df = spark.read.parquet(
        f"{inputs.add(video_statistics=[snapshot()])}/video_statistics.parquet"
    )
    (file,) = materialize(df).inputFiles()
    assert to_local_path(file).is_relative_to(to_local_path(get_checkpoint_dir(spark)))


def test_steps_clean_up_only_their_own_checkpoints(spark, rows):
    def get_data_dir(df):
        return to_local_path(df.inputFiles()[0]).parent

    external_df = materialize(rows("ca1"))
    with pytest.raises(SimulatedJobFailure), Steps() as steps:
        first_df = steps.store(external_df.union(rows("us2")))
        second_df = steps.advance(first_df.union(rows("gb3")))
        assert words(second_df) == "ca1 gb3 us2" and not get_data_dir(first_df).exists()
        raise SimulatedJobFailure
    assert not get_data_dir(second_df).exists() and words(external_df) == "ca1"


@pytest.mark.parametrize(
    ("limits", "is_broadcast"),
    [({}, True), ({"max_rows": 1}, False), ({"max_bytes": 3}, False)],
)
def test_broadcast_respects_row_and_byte_limits(rows, limits, is_broadcast):
    nested_df = rows("us1 ca2").select(
        F.struct("region", "n").alias("a.b"), F.lit(None).cast("array<int>")
    )
    plan = (
        broadcast_if_small(nested_df, **limits)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert ("broadcast" in plan) == is_broadcast


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
