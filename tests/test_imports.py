"""Tests for reading large CSV and JSON Lines files in splits. All files, including corrupt ones, are synthetic."""

import gzip
import json
import random
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import csv_text, make_landing_file_row
from tests.comparing import assert_same_rows, collect_rows
from tests.test_landing import make_malformed_files, write_files
from trendlake.operators.csv_files import explode_records, split_csv_files
from trendlake.plans.imports import DUMP_TYPES, import_history_dump, import_response_log
from trendlake.plans.landing import audit_files, audit_folder
from trendlake.session import session_setting
from trendlake.sources.executor_files import list_files
from trendlake.sources.json_lines import read_json_lines
from trendlake.sources.large_csv import list_csv_files, read_csv_parts


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_csv_records_are_independent_of_split_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é", " "]
    headers = ["title,views\n", '\r\n\n"x\n""y",title\r\n', "views\n"]
    fuzzed_texts = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(60)))
        for _ in range(150)
    ]
    files = make_malformed_files()[:30] + [
        make_landing_file_row(f"{index}.csv", text)
        for index, text in enumerate(fuzzed_texts)
    ]
    write_files(tmp_path, files)
    texts_df = spark.createDataFrame(files).drop("landed_at")
    parts_df = read_csv_parts(
        list_files(spark, str(tmp_path)), str(tmp_path), range_bytes
    )

    def group_records_by_file(split_df, *sort_columns: str) -> tuple[dict, dict]:
        valid = defaultdict(list)
        malformed = defaultdict(str)
        for row in sorted(
            collect_rows(explode_records(split_df, ["title", "views"])),
            key=itemgetter(*sort_columns),
        ):
            if row["is_whole"]:
                valid[row["object_key"]].append(
                    (row["record"], row["title"], row["views"])
                )
            else:
                malformed[row["object_key"]] += row["record"]
        return valid, malformed

    assert group_records_by_file(
        parts_df, "offset", "record_no"
    ) == group_records_by_file(split_csv_files(texts_df), "record_no")


@pytest.mark.parametrize("range_bytes", [1, 50, 1 << 20])
def test_compressed_and_uncompressed_files_yield_same_records(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é", " "]
    extensions = ["csv", "csv.gz", "csv.bz2", "csv.zst"]
    for file_id in range(60):
        text = (
            "title,views\n" + "".join(rng.choices(fragments, k=rng.randrange(200)))
            if file_id
            else ""
        )
        for extension in [*extensions, "csv.bak"]:
            with pa.output_stream(str(tmp_path / f"{file_id}.{extension}")) as file:
                file.write(text.encode())
    parts_df = read_csv_parts(
        list_csv_files(spark, str(tmp_path)), str(tmp_path), range_bytes
    )
    records = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        collect_rows(explode_records(parts_df, ["title"])),
        key=itemgetter("offset", "record_no"),
    ):
        file_id, _, extension = row["object_key"].partition(".")
        if row["is_continued"]:
            records[extension][file_id][-1][0] += row["record"]
        else:
            records[extension][file_id].append(
                [row["record"], row["is_whole"], row["title"]]
            )
    assert len(records["csv"]) > 50 and records == dict.fromkeys(
        extensions, records["csv"]
    )


@pytest.mark.parametrize("range_bytes", [9, 1 << 20])
def test_audit_folder_matches_audit_files_for_any_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    fragments = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "views", "é"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)
    ]
    near_duplicates = ["title\na\nb\n", "title\nb\na\n", "title\na\n\nb\n"]
    texts = [
        *near_duplicates,
        "",
        "\r\n\n",
        "title,views",
        'title,"a\nb",views,"tags\nx""y\n',
        *fuzzed_texts,
    ]
    texts += [file["csv_text"] for file in make_malformed_files()[:20]]
    files = {f"{index}.csv": text for index, text in enumerate(texts)}
    for extension in ("csv", "csv.gz", "csv.zst"):
        files |= {
            f"again/_{index}:00.{extension}": text
            for index, text in enumerate(texts[:10] + texts[-5:])
        }
    (tmp_path / "again").mkdir()
    for key, text in files.items():
        with pa.output_stream(str(tmp_path / key)) as file:
            file.write(text.encode())
    expected = collect_rows(
        audit_files(
            spark.createDataFrame(list(files.items()), ["object_key", "csv_text"])
        )
    )
    assert sum(row["copy_of"] is not None for row in expected) >= 9
    assert_same_rows(
        collect_rows(audit_folder(spark, str(tmp_path), range_bytes)), expected
    )


def test_audit_of_empty_folder_returns_no_rows(spark, tmp_path):
    assert audit_folder(spark, str(tmp_path)).collect() == []


def test_compressed_dump_is_imported_unless_truncated(spark, tmp_path, lake):
    csv_bytes = csv_text(
        ["region", "views"], *(["us", views] for views in range(5_000))
    ).encode()
    # Parallel compression tools write multi-member gzip files.
    compressed = gzip.compress(csv_bytes[:999]) + gzip.compress(csv_bytes[999:])
    (tmp_path / "a.csv.gz").write_bytes(compressed)
    import_history_dump(spark, str(tmp_path), lake)
    (tmp_path / "a.csv.gz").write_bytes(compressed[:-100])
    with pytest.raises(Exception, match="Truncated"):
        import_history_dump(spark, str(tmp_path), lake)
    imported_rows = spark.table(lake.name("imported_history")).select("views").collect()
    assert sorted(views for (views,) in imported_rows) == list(range(5_000))


def test_large_csv_is_read_in_parallel_with_bounded_chunk_size(spark, tmp_path):
    records = [[index, f'line\r\nn,text\r\n{index},"x"\n'] for index in range(60_000)]
    unterminated_record = '1,"' + "never closed\n" * 50_000
    (tmp_path / "one.csv").write_bytes(
        (csv_text(["n", "text"], *records) + unterminated_record).encode()
    )
    parts_df = read_csv_parts(list_files(spark, str(tmp_path)), str(tmp_path), 50_000)
    rows = collect_rows(
        explode_records(
            parts_df.withColumn("task", F.spark_partition_id()), ["n", "text"]
        )
    )
    assert (
        sorted([int(row["n"]), row["text"]] for row in rows if row["is_whole"])
        == records
    )
    chunks = sorted(
        (row["offset"], row["record"]) for row in rows if not row["is_whole"]
    )
    assert (
        "".join(text for _, text in chunks) == unterminated_record
        and max(len(text) for _, text in chunks) < 50_020
    )
    assert (
        len({row["task"] for row in rows})
        > min(spark.sparkContext.defaultParallelism, 16) / 2
    )


def test_dump_import_is_lossless_and_quarantines_malformed_records(
    spark, tmp_path, lake
):
    header = "\ufeffregion,title,tags,views,ratings_disabled,loaded_at\r\n"
    valid_csv = 'us,""," a\n""b""\\",-7,true,2024-03-10 02:30:00.000001\r\n"",,"region,title\r\n",,,2024-01-01\r\n'
    (tmp_path / "a.csv").write_bytes(
        f'{header}us,short\r\n{valid_csv}ca,"open\r\n'.encode()
    )
    null_row = dict.fromkeys(DUMP_TYPES)
    for _ in range(2):
        assert collect_rows(
            import_history_dump(spark, str(tmp_path), lake, range_bytes=16).orderBy(
                "region"
            )
        ) == [
            null_row
            | {
                "region": "",
                "tags": "region,title\r\n",
                "loaded_at": datetime(2024, 1, 1),
            },
            null_row
            | {
                "region": "us",
                "title": "",
                "tags": ' a\n"b"\\',
                "views": -7,
                "ratings_disabled": True,
            }
            | {"loaded_at": datetime(2024, 3, 10, 2, 30, 0, 1)},
        ]
    quarantine_df = spark.table(lake.name("history_quarantine")).select(
        "object_key", "offset", "record"
    )
    data_offset = len(header.encode())
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", data_offset, "us,short"),
        ("a.csv", data_offset + 10 + len(valid_csv), 'ca,"open\r\n'),
    ]
    assert spark.sql(f"SHOW PARTITIONS {lake.name('imported_history')}").count() == 2
    with pytest.raises(FileNotFoundError):
        import_history_dump(spark, str(tmp_path / "misspelt"), lake)


def test_corrupt_json_line_does_not_affect_other_lines(spark, tmp_path, lake):
    items = [
        {"id": "a"},
        {"id": "a"},
        {"id": "\ufdd0"},
        {"id": 1},
        {"ID": "b"},
        "c",
        None,
    ]
    valid_cases = {
        json.dumps({"items": items}): ("page", 7, 2),
        ' {"items": 1, "items": []} ': ("page", 0, 0),
    }
    valid_cases |= dict.fromkeys(
        ["{}", '{"items": "[1]"}', '{"Items": [1]}'], ("no_items", None, None)
    )
    corrupt_lines = [
        '{"items": [',
        " [{}] ",
        "{} {}",
        "{},{}",
        "null",
        '"{}"',
        "<html>\r",
        '{"a": NaN}',
        "{}, 1]",
    ]
    (tmp_path / "a b+é.jsonl").write_bytes(
        "\n".join([*corrupt_lines, "", " \t", *valid_cases, *corrupt_lines]).encode()
    )
    expected = [(*summary, None) for summary in valid_cases.values()]
    expected += [("corrupt", None, None, line) for line in corrupt_lines] * 2
    rows = import_response_log(spark, str(tmp_path), lake).collect()
    assert Counter(map(tuple, rows)) == Counter(
        ("a b+é.jsonl", *row) for row in expected
    )
    third_ids_df = spark.sql(
        f"SELECT response:items[2].id::string FROM {lake.name('logged_responses')}"
    )
    assert third_ids_df.dropna().collect() == [("\ufdd0",)]


def test_large_json_lines_file_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(
        "".join(f'{{"n": {number}}}\n' for number in range(30_000))
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        lines_df = read_json_lines(spark, str(tmp_path))
        rows = lines_df.select(
            F.variant_get("value", "$.n", "int"), F.spark_partition_id()
        ).collect()
    assert sorted(number for number, _ in rows) == list(range(30_000))
    assert len({partition_id for _, partition_id in rows}) > 30
