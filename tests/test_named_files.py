"""Test writing files whose paths come from the `object_key` column."""

import tracemalloc

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.measuring import measure_max_task_shuffle_rows
from trendlake.session import session_setting
from trendlake.sources import named_files
from trendlake.sources.executor_files import (
    resolve_file_system,
    iter_entry_files,
    list_files,
)
from trendlake.sources.named_files import write_named_files

N_LINES = 20_000
EXPECTED = {
    "a/small.txt": ["é0\n"],
    "large.txt": [f"é{line_no}\n" for line_no in range(1, N_LINES)],
}


@pytest.fixture
def lines(spark):
    """Return the expected lines in scrambled order across five partitions."""
    line_no = F.col("id") * 7_919 % N_LINES
    return spark.range(0, N_LINES, 1, 5).select(
        F.when(line_no == 0, "a/small.txt").otherwise("large.txt").alias("object_key"),
        line_no.alias("place"),
        F.format_string("é%d\n", line_no).alias("text"),
    )


@pytest.fixture(params=[True, False], ids=["random writes", "streams only"])
def folder(request, tmp_path, monkeypatch):
    monkeypatch.setattr(named_files, "_allows_random_writes", lambda _: request.param)
    return tmp_path


def read_output_files(folder) -> dict[str, list[str]]:
    files = (file for file in folder.rglob("*") if file.is_file())
    return {
        str(file.relative_to(folder)): file.read_text("utf-8").splitlines(True)
        for file in files
    }


@pytest.mark.parametrize("place", ["place", "1"])
def test_large_file_is_split_across_tasks(spark, tmp_path, lines, place):
    parts_df = lines.withColumn("place", F.expr(place))
    max_task_rows = measure_max_task_shuffle_rows(
        spark, lambda: write_named_files(parts_df, str(tmp_path))
    )
    assert 0 < max_task_rows < 1.5 * N_LINES / spark.sparkContext.defaultParallelism
    assert sorted(read_output_files(tmp_path)["large.txt"]) == sorted(
        EXPECTED["large.txt"]
    )


def test_concatenates_parts_in_order_and_overwrites_existing_file(folder, lines):
    (folder / "large.txt").write_text("old\n" * 100_000)
    sizes = dict(
        write_named_files(lines, str(folder), "né\n", task_bytes=10_000).collect()
    )
    assert read_output_files(folder) == {
        key: ["né\n", *texts] for key, texts in EXPECTED.items()
    }
    assert sizes == {key: (folder / key).stat().st_size for key in EXPECTED}


def test_rows_without_sort_key_are_not_shuffled(spark, folder, lines):
    parts_df = lines.drop("place")
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: write_named_files(parts_df, str(folder), "né\n")
        )
        <= 6
    )
    files = {
        key: (header, sorted(texts))
        for key, (header, *texts) in read_output_files(folder).items()
    }
    assert files == {key: ("né\n", sorted(texts)) for key, texts in EXPECTED.items()}


def test_python_worker_memory_is_bounded(spark, tmp_path, monkeypatch):
    original_write_pieces = named_files._write_pieces
    peak_memory_file = tmp_path / "peak"

    def write_with_memory_tracing(*args):
        tracemalloc.start()
        try:
            yield from original_write_pieces(*args)
            peak_memory_file.write_text(str(tracemalloc.get_traced_memory()[1]))
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(named_files, "_write_pieces", write_with_memory_tracing)
    text = "x" * 99_996 + "\U0001f600"
    parts_df = spark.range(0, 400, 1, 1).select(
        F.format_string("%d.txt", F.col("id") % 3).alias("object_key"),
        F.lit(text).alias("text"),
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"):
        write_named_files(parts_df, str(tmp_path / "files"))
    assert int(peak_memory_file.read_text()) < 20 << 20
    assert read_output_files(tmp_path / "files") == {
        f"{index}.txt": [text * n] for index, n in enumerate([134, 133, 133])
    }


def test_writes_empty_file_for_empty_text_and_rejects_null_text(spark, tmp_path):
    parts_df = spark.sql("SELECT 'empty.txt' AS object_key, '' AS text")
    assert dict(write_named_files(parts_df, str(tmp_path)).collect()) == {
        "empty.txt": 0
    }
    with pytest.raises(PythonException, match="null text"):
        write_named_files(
            parts_df.withColumn("text", F.lit(None).cast("string")), str(tmp_path)
        )
    assert read_output_files(tmp_path) == {"empty.txt": []}


def test_lists_all_files_in_large_folder_with_bounded_memory(spark, tmp_path):
    (tmp_path / "many" / "below").mkdir(parents=True)
    sizes = {f"many/{index}.csv": index % 5 for index in range(3_500)} | {
        "many/below/_a:b.csv": 7
    }
    for key, size in sizes.items():
        (tmp_path / key).write_bytes(b"x" * size)
    file_system, root = resolve_file_system(str(tmp_path))
    tracemalloc.start()
    try:
        assert sum(1 for _ in iter_entry_files(file_system, root, "many")) == len(sizes)
        assert tracemalloc.get_traced_memory()[1] < 100_000
    finally:
        tracemalloc.stop()
    listed_files = (
        list_files(spark, str(tmp_path)).select("object_key", "n_bytes").collect()
    )
    assert sorted(map(tuple, listed_files)) == sorted(sizes.items())


def test_rejects_path_traversal_in_object_key(tmp_path, lines):
    with pytest.raises(PythonException, match="could lead out"):
        write_named_files(
            lines.withColumn("object_key", F.lit("../out")), str(tmp_path / "in")
        )
    assert read_output_files(tmp_path) == {}
