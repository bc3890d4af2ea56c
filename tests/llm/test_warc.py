"""Tests for writing and reading WARC archives. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as source
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from trendlake.llm.archiving import archive_pages, read_archived_pages
from trendlake.llm.warc_format import CorruptArchiveError, encode_record, read_records
from trendlake.llm.warc_source import WarcSource, read_warc

PAGES_SCHEMA = "page_id long, url string, html string, payload string, sha1 string"
EMBEDDED_HEADER_TEXT = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


RECORDS = [
    make_warc_record("warcinfo", b""),
    make_warc_record(
        "response",
        b"HTTP/1.1 404 Gone\r\n\r\nbody",
        "Content-Type: application/http\r\nWARC-Target-URI: http://a\r\n",
    ),
    make_warc_record(
        "resource",
        bytes(range(256)) * 9_000,
        "WARC-Target-URI: http://b\r\nNote: two\r\n lines\r\n",
    ),
]
LAYOUTS = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


def parse_warc_bytes(content, header_filter=lambda headers: True):
    return list(
        read_records(io.BufferedReader(io.BytesIO(content)), header_filter, True)
    )


@pytest.mark.parametrize(
    ("min_bytes", "originals"),
    [(0, {9: "2", 3: "2", None: "2", 5: "4"}), (1, {9: "2", 3: "2", None: "2"})],
)
def test_archive_round_trips_pages_and_deduplicates_payloads(
    spark, tmp_path, min_bytes, originals
):
    pages = [
        (9, "http://a", EMBEDDED_HEADER_TEXT),
        (2, "http://b\r\nPage-ID: 7", EMBEDDED_HEADER_TEXT),
        (3, None, EMBEDDED_HEADER_TEXT),
        (None, "u", EMBEDDED_HEADER_TEXT),
    ]
    pages += [
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "long " * 500_000),
        (7, "u", "x"),
        (7, "u", "x"),
    ]
    archive_pages(
        spark.createDataFrame([(*page, "x", "y") for page in pages], PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=min_bytes,
    )
    expected = [
        {
            "page_id": page_id and str(page_id),
            "payload_bytes": len((html or "").encode()),
            "payload_digest": base64.b32encode(
                hashlib.sha1((html or "").encode()).digest()
            ).decode(),
            "record_type": "revisit" if page_id in originals else "response",
            "refers_to": originals.get(page_id),
        }
        for page_id, _, html in pages
    ]
    assert_same_rows(
        collect_rows(read_archived_pages(spark, str(tmp_path)).drop("target_uri")),
        expected,
    )
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(EMBEDDED_HEADER_TEXT.encode())
        == 1
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/new")
    assert collect_rows(read_archived_pages(spark, f"{tmp_path}/new")) == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_third_party_archives(layout):
    info, response, resource = parse_warc_bytes(LAYOUTS[layout])
    assert (info.block, response.block[-4:], len(resource.block)) == (
        b"",
        b"body",
        256 * 9_000,
    )
    assert resource.headers["note"] == "two lines"
    assert parse_warc_bytes(
        LAYOUTS[layout], lambda headers: headers["warc-type"] == "response"
    ) == [response]
    for matches_filter in (True, False):
        with pytest.raises(CorruptArchiveError):
            parse_warc_bytes(LAYOUTS[layout][:-200], lambda headers: matches_filter)


def test_filtered_out_payload_is_not_decompressed():
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, hashlib.shake_128().digest(100_000))
    )
    corrupt_record[50_000:60_000] = bytes(10_000)
    content = bytes(corrupt_record) + encode_record({"WARC-Type": "response"}, b"kept")
    assert [
        record.block
        for record in parse_warc_bytes(
            content, lambda headers: headers["warc-type"] == "response"
        )
    ] == [b"kept"]
    with pytest.raises(CorruptArchiveError):
        parse_warc_bytes(content)


def test_pushes_down_header_filters_and_partitions_files_by_size(tmp_path):
    for name in ("a.warc", "b.warc", "c.warc", "_pending-d.warc", "e.txt"):
        (tmp_path / name).write_bytes(RECORDS[0])
    warc_source = WarcSource(
        {
            "path": str(tmp_path),
            "partitionBytes": str(2 * len(RECORDS[0])),
            "fixedFilters": "true",
        }
    )
    reader = warc_source.reader(warc_source.schema())
    payload_filter = source.IsNotNull(("payload",))
    assert reader.pushFilters(
        [source.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 1]


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)
    uri = F.col("target_uri")
    for condition, expected_count in [
        (uri != "http://a", 3),
        (uri.isNull(), 3),
        (uri.startswith("http") & (F.col("content_length") < 99), 3),
    ]:
        assert read_warc(spark, str(tmp_path), condition).count() == expected_count
    responses_df = read_warc(
        spark, str(tmp_path), F.col("record_type").isin("response", "request")
    )
    assert " IN " not in responses_df._jdf.queryExecution().executedPlan().toString()
    assert (
        responses_df.select("http_status", "payload").collect() == [(404, b"body")] * 3
    )


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain.warc"])
    for records_df in (
        read_warc(spark, str(tmp_path), "record_type <> 'x'"),
        spark.read.format("warc").load(str(tmp_path)),
    ):
        assert [
            records_df.filter("record_type = 'response'").count(),
            records_df.count(),
        ] == [1, 3]


def test_corrupt_archive_raises_or_reports_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(LAYOUTS["plain.warc"][:-200])
    with pytest.raises(PySparkException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()
    rows = read_warc(spark, str(tmp_path), onDamage="report").collect()
    assert [row.error for row in rows] == [None, None, "The file ends within a record"]
    for condition in ("record_type = 'response'", F.length("payload") == 4):
        filtered_rows = read_warc(
            spark, str(tmp_path), condition, onDamage="report"
        ).collect()
        assert [row.error for row in filtered_rows] == [
            None,
            "The file ends within a record",
        ]


def test_long_header_is_not_truncated():
    uri = "http://a/" + "b:c" * 500_000
    (record,) = parse_warc_bytes(encode_record({"WARC-Target-URI": uri}, b"body"))
    assert record.headers == {"warc-target-uri": uri, "content-length": "4"}
