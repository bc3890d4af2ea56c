"""Test landing CSV jobs against Python's csv module, using sample data and synthetic malformed files."""

import csv
import io
import os
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.building import (
    NOON,
    InputTables,
    csv_text,
    make_landing_file_row,
    make_arrival_event_row,
    make_page_row,
    snapshot,
)
from tests.comparing import (
    assert_same_rows,
    query_duckdb_rows,
    to_local_path,
    collect_rows,
)
from tests.stopping import stopping_at
from trendlake.plans import run_files
from trendlake.plans.arrivals import parse_arrival_events
from trendlake.plans.cataloguing import crawl_landing_files, register_landing_partitions
from trendlake.plans.cleansing import cleanse_table
from trendlake.plans.column_statistics import profile_landed_columns
from trendlake.plans.in_place import register_landing_area
from trendlake.plans.landing import audit_landing_files, landing_csv_to_parquet
from trendlake.plans.repairs import backfill_missing_days
from trendlake.plans.run_files import land_run_files
from trendlake.schemas import LANDING_COLUMNS, LANDING_TYPES
from trendlake.sources.inputs import read_input
from trendlake.sources.ledger import Ledger
from trendlake.sources.table import Table
from trendlake.streaming.monitors import stream_notification_lag


def split(text: str) -> tuple[list[str], list[list[str]], int]:
    """Parse CSV text into its header, valid records and malformed record count."""
    records, n_unclosed = [], 0
    try:
        records.extend(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )
    except csv.Error:
        n_unclosed = 1
    header, *records = records or [[]]
    valid_records = [record for record in records if len(record) == len(header)]
    return header, valid_records, len(records) - len(valid_records) + n_unclosed


def record_to_dict(header: list[str], record: list[str]) -> dict[str, str]:
    return {name: record[header.index(name)] for name in header}


def parse_bigint(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text) + 0.5) <= 2**63
        else None
    )


def make_malformed_files() -> list[dict]:
    rng = random.Random(7)
    columns = list(LANDING_COLUMNS)
    headers = [columns] * 4 + [
        columns[::-1],
        columns[:5],
        [*columns, "views", "Views", "region", "", "a,`b`"],
    ]
    values = [
        "",
        "7",
        " 7 ",
        "True",
        "x",
        'say "hi"',
        "a,b",
        "l1\nl2",
        "x\r\ny",
        "z\r",
        "end\\",
        "é😀",
        ".",
    ]
    files = []
    for index in range(80):
        header = rng.choice(headers)
        field_counts = [len(header)] * 6 + [len(header) - 1, len(header) + 1, 0]
        records = [
            rng.choices(values, k=rng.choice(field_counts))
            for _ in range(rng.randrange(5))
        ]
        text = csv_text(header, *records)
        truncated = text[: rng.randint(len(csv_text(header)), len(text))]
        unclosed_quote = (
            text + "," * (len(header) - rng.choice([0, 1])) + '"open,\r\nmore'
        )
        malformed_texts = [
            truncated,
            unclosed_quote,
            "\r\n" + text,
            text.removesuffix("\r\n"),
            "",
            "\n",
        ]
        text = rng.choice([text] * 4 + malformed_texts)
        folder = rng.choice(
            ["region=us", "region=ca", "region=in", "region=US", "loose"]
        )
        files.append(make_landing_file_row(f"{folder}/{index}.csv", text))
    duplicates = [
        file | {"object_key": f"region=gb/{index}.csv"}
        for index, file in enumerate(files[:15])
    ]
    typed_csv = csv_text(
        ["whole", "real", "huge", "flag", "none"], ["-1", "1", "9" * 20, "TRUE", ""]
    )
    return [
        *files,
        *duplicates,
        make_landing_file_row("region=us/types.csv", typed_csv + "+2,2.5,1,false,\n"),
    ]


@pytest.fixture(scope="module", params=["sample", "damaged"])
def landing(request, sample_data, tmp_path_factory):
    """Return a data directory and the rows of its `landing_files` table."""
    if request.param == "sample":
        data_dir = sample_data("sf0.01")
    else:
        data_dir = InputTables(tmp_path_factory.mktemp("landing")).add(
            landing_files=make_malformed_files()
        )
    return data_dir, query_duckdb_rows("FROM landing_files", data_dir)


def write_files(folder: Path, files: list[dict]) -> str:
    """Write landing file rows to disk under `folder` and return its parent, the data directory."""
    for file in files:
        (folder / file["object_key"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["object_key"]).write_bytes(file["csv_text"].encode())
    return str(folder.parent)


def corrupt_checksum(path: Path) -> None:
    """Write an invalid checksum so that Hadoop fails any job that opens the file."""
    path.with_name(f".{path.name}.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")


@pytest.mark.parametrize("are_real", [False, True], ids=["table", "files"])
def test_casts_valid_records_and_quarantines_malformed_records(
    spark, lake, landing, tmp_path, are_real
):
    data_dir, files = landing
    data_dir = write_files(tmp_path / "landing_files", files) if are_real else data_dir
    converters = {
        "string": str,
        "bigint": lambda text: parse_bigint(text.strip()),
        "boolean": lambda text: {"true": True, "false": False}.get(
            text.strip().lower()
        ),
    }
    expected, bad_counts = [], Counter()
    for file in files:
        if region_match := re.match("region=(ca|gb|us)/", file["object_key"]):
            header, valid_records, bad_counts[file["object_key"]] = split(
                file["csv_text"]
            )
            for raw in (record_to_dict(header, record) for record in valid_records):
                typed = {
                    name: converters[dtype](raw.get(name, ""))
                    for name, dtype in LANDING_TYPES.items()
                }
                expected.append(typed | {"region": region_match[1]})
    assert_same_rows(
        collect_rows(landing_csv_to_parquet(spark, data_dir, lake)), expected
    )
    assert (
        Counter(
            row["object_key"] for row in collect_rows(lake.table("bad_records").read())
        )
        == +bad_counts
    )


def test_audit_reports_every_file(spark, landing):
    data_dir, files = landing
    expected = []
    for file in files:
        header, valid_records, n_bad = split(file["csv_text"])
        original_key = min(
            other["object_key"]
            for other in files
            if other["csv_text"] == file["csv_text"]
        )
        status = (
            "reordered" if sorted(header) == sorted(LANDING_COLUMNS) else "different"
        )
        expected.append(
            {
                "object_key": file["object_key"],
                "header_status": {(): "empty", LANDING_COLUMNS: "expected"}.get(
                    tuple(header), status
                ),
                "n_missing": len(set(LANDING_COLUMNS) - set(header)),
                "n_unknown": sum(name not in LANDING_COLUMNS for name in header),
                "n_good": len(valid_records),
                "n_bad": n_bad,
                "copy_of": (
                    original_key
                    if valid_records and original_key != file["object_key"]
                    else None
                ),
            }
        )
    assert_same_rows(collect_rows(audit_landing_files(spark, data_dir)), expected)


def reference_inferred_columns(files: list[dict]) -> list[dict]:
    type_checks = {
        "bigint": lambda text: parse_bigint(text) is not None,
        "double": lambda text: re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text),
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    file_counts, values = Counter(), defaultdict(list)
    for header, valid_records, _ in (split(file["csv_text"]) for file in files):
        file_counts.update(set(header))
        for name, text in (
            field
            for record in valid_records
            for field in record_to_dict(header, record).items()
        ):
            values[name] += [text] if text else []
    return [
        {
            "column_name": name,
            "inferred_type": next(
                (
                    dtype
                    for dtype in type_checks
                    if values[name] and all(map(type_checks[dtype], values[name]))
                ),
                "string",
            ),
            "n_files": file_counts[name],
            "n_values": len(values[name]),
        }
        for name in file_counts
    ]


def test_crawl_infers_all_column_types(spark, lake, landing):
    data_dir, files = landing
    assert_same_rows(
        collect_rows(crawl_landing_files(spark, data_dir, lake)),
        reference_inferred_columns(files),
    )
    assert spark.table(lake.name("landed")).count() == sum(
        len(split(f["csv_text"])[1]) for f in files
    )


def test_incremental_crawl_adds_columns_and_partitions_and_widens_types(
    spark, inputs, lake, reopen
):
    initial_files = [
        make_landing_file_row("region=us/1.csv", csv_text(["views", "id"], [5, "a"]))
    ]
    new_files = [
        make_landing_file_row(
            "region=ca/2.csv", csv_text(["id", "ratio", "views"], ["b", 0.5, 6.5])
        )
    ]
    crawl_landing_files(spark, inputs.add(landing_files=initial_files), lake)
    assert dict(spark.table(lake.name("landed")).dtypes)["views"] == "bigint"

    with stopping_at(Ledger, "record"):
        crawl_landing_files(spark, inputs.add(landing_files=new_files), lake)
    lake = reopen(lake)
    for _ in range(2):
        columns_df = crawl_landing_files(spark, inputs.path, lake)
        assert_same_rows(
            collect_rows(columns_df),
            reference_inferred_columns(initial_files + new_files),
        )
    assert_same_rows(
        collect_rows(spark.table(lake.name("landed")).drop("object_key")),
        [
            {"views": 5.0, "id": "a", "ratio": None, "region": "us"},
            {"views": 6.5, "id": "b", "ratio": 0.5, "region": "ca"},
        ],
    )
    assert spark.sql(f"SHOW PARTITIONS {lake.name('landed_inventory')}").count() == 2


def test_registers_new_folders_as_partitions(spark, inputs, lake):
    register_landing_partitions(
        spark,
        inputs.add(landing_files=[make_landing_file_row("region=us/1", "é")]),
        lake,
    )
    inputs.add(
        landing_files=[
            make_landing_file_row("region=US/2", ""),
            make_landing_file_row("region=us/3", "ab"),
        ]
    )
    regions = collect_rows(register_landing_partitions(spark, inputs.path, lake))
    sizes = {row["region"]: (row["n_files"], row["n_bytes"]) for row in regions}
    assert sizes == {"us": (2, 4), "US": (1, 0)}
    partitions = spark.sql(
        f"SHOW PARTITIONS {lake.name('landing_inventory')}"
    ).collect()
    assert sorted(row[0] for row in partitions) == ["region=US", "region=us"]


def test_registers_files_with_any_name_without_opening_them(spark, tmp_path, lake):
    folder = tmp_path / "landing_files"
    keys = [
        "us/a.csv",
        "us/_resent.csv",
        "us/.b.csv",
        "us/_old/d.csv",
        "us/10:00.csv",
        "gb/e.txt",
    ]
    files = [make_landing_file_row(f"region={key}", "é\n") for key in keys]
    for batch in (files[:2], files):
        data_dir = write_files(folder, batch)
        corrupt_checksum(folder / "region=us/a.csv")
        regions_df = register_landing_partitions(spark, data_dir, lake)
    assert sorted(regions_df.select("region", "n_files", "n_bytes").collect()) == [
        ("gb", 1, 3),
        ("us", 5, 15),
    ]


def test_reads_files_on_disk_as_batch_and_streaming_input(spark, inputs):
    inputs.add(arrival_events=[])
    folder = Path(inputs.path) / "landing_files"
    (folder / "region=us").mkdir(parents=True)
    (folder / "notes.txt").write_text("not a landed file")
    (folder / "zero_bytes_are_skipped.csv").touch()
    landed_at = datetime(2024, 3, 10, 2, 30)
    files = [
        make_landing_file_row(key, "é\r\n", landed_at)
        for key in ("region=us/a b+100%.csv", "loose.csv")
    ]
    for file in files:
        (folder / file["object_key"]).write_bytes(file["csv_text"].encode())
        os.utime(
            folder / file["object_key"],
            (0, landed_at.replace(tzinfo=timezone.utc).timestamp()),
        )
    assert_same_rows(
        collect_rows(read_input(spark, inputs.path, "landing_files")), files
    )
    lag_df = stream_notification_lag(spark, inputs.path)
    assert {row["object_key"] for row in collect_rows(lag_df)} == {
        file["object_key"] for file in files
    }

    (folder / "region=us" / "empty.csv").touch()
    header_statuses = dict(
        audit_landing_files(spark, inputs.path)
        .select("object_key", "header_status")
        .collect()
    )
    assert (
        header_statuses["region=us/empty.csv"]
        == header_statuses["zero_bytes_are_skipped.csv"]
        == "empty"
    )
    assert register_landing_partitions(spark, inputs.path).select(
        "region", "n_files"
    ).collect() == [("us", 2)]


def test_quarantines_invalid_notifications(spark, inputs, lake):
    events = [
        make_arrival_event_row(1, "region=us/a b+cé.json", "second"),
        make_arrival_event_row(2, "key", bucket=None),
        make_arrival_event_row(3) | {"body": "{"},
    ]
    arrivals_df = parse_arrival_events(spark, inputs.add(arrival_events=events), lake)
    assert {
        row["object_uri"] for row in collect_rows(arrivals_df.filter("status = 'ok'"))
    } == {
        "s3://chart-landing/region=us/a b+cé.json",
        "s3://chart-landing/second",
    }
    quarantine_df = spark.table(lake.name("arrival_quarantine")).select(
        "message_id", "status"
    )
    assert sorted(map(tuple, quarantine_df.collect())) == [
        (2, "missing_field"),
        (3, "unreadable"),
    ]


def reference_region_records(files: list[dict]) -> list[dict]:
    """Return the valid records from files in region partitions, with landing columns as strings."""
    rows = []
    for file in files:
        header, records, _ = split(file["csv_text"])
        if region_match := re.match("region=([^/]+)/", file["object_key"]):
            source_metadata = {
                "region": region_match[1],
                "source_key": file["object_key"],
            }
            rows += [
                {
                    name: record_to_dict(header, record).get(name, "")
                    for name in LANDING_COLUMNS
                }
                | source_metadata
                for record in records
            ]
    return rows


def test_queries_landing_files_in_place(spark, tmp_path, lake):
    files = [
        *make_malformed_files(),
        make_landing_file_row(
            "region=a %41+é/deep/x y.txt", csv_text(["title"], ["t"])
        ),
    ]
    unusual_keys = [
        "us/_resent.csv",
        "us/.b.csv",
        "us/_old/d.csv",
        "us/2024-02-01T10:00:00.csv",
        "us/_a=b",
    ]
    files += [
        make_landing_file_row(f"region={key}", csv_text(["title"], [key]))
        for key in [*unusual_keys, "a:b/c"]
    ]
    for batch in (files[:10], files):
        write_files(tmp_path, batch)
        view_name = register_landing_area(lake, str(tmp_path))
        assert_same_rows(
            collect_rows(spark.sql(f"SELECT * FROM {view_name}")),
            reference_region_records(batch),
        )
    assert not any(entry.is_file() for entry in to_local_path(lake.root).rglob("*"))
    corrupt_checksum(tmp_path / "region=us/types.csv")
    pruned_plan = (
        spark.table(view_name)
        .filter("region = 'ca'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "unusual_landed_files" not in pruned_plan
    n_rows = sum(row["region"] == "ca" for row in reference_region_records(files))
    assert cleanse_table(spark, lake, view_name, regions=["ca"]).count() == n_rows > 0


def reference_column_statistics(files: list[dict]) -> list[dict]:
    converters = {"bigint": int, "double": float, "boolean": str.lower, "string": str}
    files = [file for file in files if re.match("region=[^/]+/", file["object_key"])]
    records_by_region = defaultdict(list)
    for file in files:
        header, valid_records, _ = split(file["csv_text"])
        for record in valid_records:
            records_by_region[
                file["object_key"].split("/")[0].removeprefix("region=")
            ].append(record_to_dict(header, record))
    statistics = []
    for name, dtype, *_ in (
        column.values() for column in reference_inferred_columns(files)
    ):
        for region, region_records in records_by_region.items():
            values = [
                converters[dtype](record[name])
                for record in region_records
                if record.get(name)
            ]
            numeric_values = [
                float(value) for value in values if dtype in ("bigint", "double")
            ]
            statistics.append(
                {"region": region, "column_name": name, "column_type": dtype}
                | {
                    "n_nulls": len(region_records) - len(values),
                    "n_distinct": len(set(values)),
                }
                | {
                    "min_number": min(numeric_values, default=None),
                    "max_number": max(numeric_values, default=None),
                }
            )
    return statistics


def test_profiles_columns_in_place_and_widens_types_on_refresh(spark, tmp_path, lake):
    header = ["n", "${spark.master}", "flag"]
    folder = tmp_path / "landing_files"
    records = [["07", "x" * 64, "TRUE"], ["+7", "x" * 65, "true"]]
    initial_files = [
        make_landing_file_row("region=us/first.csv", csv_text(header, *records))
    ]
    new_files = [
        *make_malformed_files(),
        make_landing_file_row(
            "region=gb/_2.csv", csv_text(["N", "n"], [1, "-0.0"], [2, "0"])
        ),
    ]
    for files, expected_type in (
        (initial_files, "bigint"),
        (initial_files + new_files, "double"),
    ):
        profile_df = profile_landed_columns(spark, write_files(folder, files), lake)
        assert_same_rows(collect_rows(profile_df), reference_column_statistics(files))
        assert (
            dict(spark.table(lake.name("regional_landed")).dtypes)["n"] == expected_type
        )
    view_df = spark.table(lake.name("regional_landed"))
    assert all(
        to_local_path(file).is_relative_to(folder) for file in view_df.inputFiles()
    )
    corrupt_checksum(folder / "region=us/first.csv")
    assert view_df.filter("region = 'gb'").selectExpr("sum(N_2)").first()[0] == 3


def test_incremental_crawl_reads_only_new_files(spark, tmp_path, lake):
    files = [
        make_landing_file_row(f"region=us/{index}.csv", csv_text(["views"], [index]))
        for index in range(2)
    ]
    crawl_landing_files(spark, write_files(tmp_path / "landing_files", files[:1]), lake)
    corrupt_checksum(tmp_path / "landing_files/region=us/0.csv")
    columns_df = crawl_landing_files(
        spark, write_files(tmp_path / "landing_files", files[1:]), lake
    )
    assert collect_rows(columns_df) == reference_inferred_columns(files)


def test_writes_one_uniquely_named_file_per_run(spark, inputs, lake):
    items = [
        {"id": key, "snippet": {"title": "a,\r b\\"}, "statistics": {}}
        for key in ("v", "v", 7, True)
    ]
    inputs.add(
        chart_pages=[
            make_page_row(1, {"items": items}, run_id=5),
            make_page_row(2, None, run_id=6, http_status=429),
        ]
    )
    with stopping_at(Table, "write"):
        land_run_files(spark, inputs.path, lake)
    land_run_files(spark, inputs.path, lake)
    manifest_df = land_run_files(
        spark,
        inputs.add(chart_pages=[make_page_row(3, {"items": items[:1]}, run_id=1)]),
        lake,
    )

    stem = "region=us/240105120000_US_videos"
    expected = [
        (f"{stem}.csv", 0, 3, 2),
        (f"{stem}_1.csv", 0, 1, 1),
        (f"{stem}_6.csv", 1, 0, 0),
    ]
    assert (
        sorted(
            manifest_df.select("object_key", "n_failed", "n_rows", "n_videos").collect()
        )
        == expected
    )
    folder = to_local_path(lake.root) / "landing_files"
    assert len(list(folder.glob("*/*"))) == 3
    for key, _, n_rows, _ in expected:
        header, records, n_bad = split((folder / key).read_bytes().decode())
        assert (header, n_bad) == (list(LANDING_COLUMNS), 0)
        assert [record_to_dict(header, record)["title"] for record in records] == [
            "a,\r b\\"
        ] * n_rows


def test_writes_one_complete_file_per_run_despite_failures_and_late_pages(
    spark, inputs, lake
):
    def add_page(page_id: int, minutes: int) -> None:
        body = {"items": [{"id": f"v{page_id}", "statistics": {}}]}
        inputs.add(
            chart_pages=[
                make_page_row(
                    page_id, body, fetched_at=NOON + timedelta(minutes=minutes)
                )
            ]
        )

    def get_file_row_counts() -> dict[str, int]:
        landed_files = (to_local_path(lake.root) / "landing_files").glob("*/*")
        return {
            f"region=us/{file.name}": len(split(file.read_text())[1])
            for file in landed_files
        }

    def get_manifest_row_counts() -> dict[str, int]:
        return dict(
            lake.table("run_manifest").read().select("object_key", "n_rows").collect()
        )

    add_page(1, minutes=0)
    with stopping_at(run_files, "read_csv_parts"):
        land_run_files(spark, inputs.path, lake)
    add_page(2, minutes=1)
    land_run_files(spark, inputs.path, lake)
    assert (
        get_file_row_counts()
        == get_manifest_row_counts()
        == {"region=us/240105120100_US_videos.csv": 2}
    )

    add_page(3, minutes=2)
    with stopping_at(run_files, "write_named_files"):
        land_run_files(spark, inputs.path, lake)
    assert get_file_row_counts() == get_manifest_row_counts() == {}
    add_page(4, minutes=-9)
    land_run_files(spark, inputs.path, lake)
    assert (
        get_file_row_counts()
        == get_manifest_row_counts()
        == {"region=us/240105120200_US_videos.csv": 4}
    )
    assert (
        len(list((to_local_path(lake.root) / "landing_files_retired").glob("*/*/*")))
        == 2
    )


def test_rerun_preserves_backfilled_days_when_source_files_change(spark, inputs, lake):
    def run_backfill(*files: dict) -> dict[int, int]:
        gaps_df = backfill_missing_days(spark, write_files(folder, list(files)), lake)
        return {row.snapshot_date.day: row.n_rows for row in gaps_df.collect()}

    def make_daily_file(name: str, day: int) -> dict:
        return make_landing_file_row(
            f"region=us/{name}.csv", csv_text(["trending_date"], [f"24.0{day}.01"])
        )

    inputs.add(
        video_statistics=[
            snapshot(trending_date=day) for day in ("24.01.01", "24.04.01")
        ]
    )
    folder = Path(inputs.path) / "landing_files"
    assert (
        run_backfill(make_daily_file("first", 2))
        == run_backfill(make_daily_file("again", 2))
        == {2: 1, 3: 0}
    )
    for file in folder.glob("*/*"):
        file.unlink()
    assert run_backfill(make_daily_file("late", 3)) == {2: 1, 3: 1}
    assert spark.table(lake.name("repaired_statistics")).count() == 4


def test_backfills_missing_days_once_from_matching_region(spark, inputs, lake):
    history = [snapshot(trending_date=day) for day in ("24.01.01", "24.04.01")] + [
        snapshot(region="a/b", trending_date="")
    ]
    text = csv_text(
        ["views", "video_id", "trending_date"],
        [" 7", "v", "24.02.01"],
        ["x", "", "24.02.01"],
        [1, "v", "24.01.01"],
        [1],
    )
    files = [
        make_landing_file_row(key, text)
        for key in (
            "region=us/1.csv",
            "region=us/again/1.csv",
            "region=US/1.csv",
            "region=a/b/1.csv",
        )
    ]
    inputs.add(video_statistics=history, landing_files=files)
    for _ in range(2):
        gaps = backfill_missing_days(spark, inputs.path, lake).collect()
        assert {(row.region, row.snapshot_date.day): row[2:] for row in gaps} == {
            ("us", 2): (4, 2, 1, 14),
            ("a/b", 1): (1, 1, 1, 1),
            ("a/b", 2): (2, 1, 1, 7),
        } | dict.fromkeys([("us", 3), ("a/b", 3), ("a/b", 4)], (0, 0, 0, 0))
        assert (
            spark.table(lake.name("repaired_statistics"))
            .filter(f"loaded_at = '{NOON}'")
            .count()
            == 3 + 7
        )
