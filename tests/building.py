"""Builders for test input tables. All rows, including the malformed ones, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from trendlake.schemas import INPUT_SCHEMAS, LANDING_COLUMNS

NOON = datetime(2024, 1, 5, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class InputTables:
    """An appendable data directory. Each `add` call writes one new Parquet file per table."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)

    def add(self, **tables: list[dict]) -> str:
        """Append rows, filling missing columns with null, and return the data directory path."""
        for name, rows in tables.items():
            columns = (column.split() for column in INPUT_SCHEMAS[name].split(", "))
            schema = pa.schema(
                [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
            )
            folder = Path(self.path) / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            file = folder / f"part-{len(list(folder.iterdir()))}.parquet"
            # Write to a hidden file and then rename it, since a running stream may be watching the directory.
            pq.write_table(pa.Table.from_pylist(rows, schema), folder / ".incomplete")
            (folder / ".incomplete").rename(file)
        return self.path


def format_chart_date(day: date) -> str:
    return day.strftime("%y.%d.%m")


def snapshot(
    video_id="v", trending_date="24.05.01", region="us", loaded_at=NOON, **more
) -> dict:
    """Build a `video_statistics` row."""
    keys = {"video_id": video_id, "trending_date": trending_date, "region": region}
    return {**keys, "loaded_at": loaded_at, **more}


def raw_row(
    video_id="v", trending_date="24.05.01", region="us", landed_at=NOON, **more
) -> dict:
    """Build a `raw_statistics` row."""
    keys = {"video_id": video_id, "trending_date": trending_date, "region": region}
    return {**keys, "source_key": "file", "landed_at": landed_at, **more}


def _serialize_body(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def make_page_row(page_id: int, body: object, **more) -> dict:
    """Build a `chart_pages` row, serializing the body as JSON unless it is a string or None."""
    defaults = {
        "run_id": 1,
        "region_code": "US",
        "fetched_at": NOON,
        "http_status": 200,
    }
    return {**defaults, "page_id": page_id, "body": _serialize_body(body), **more}


def make_document_row(object_key: str, body: object, landed_at=NOON) -> dict:
    """Build a `dimension_docs` row."""
    return {
        "object_key": object_key,
        "landed_at": landed_at,
        "body": _serialize_body(body),
    }


def make_landing_file_row(object_key: str, csv_text: str, landed_at=NOON) -> dict:
    """Build a `landing_files` row."""
    return {"object_key": object_key, "landed_at": landed_at, "csv_text": csv_text}


def make_arrival_event_row(
    message_id: int, *object_keys: str, received_at=NOON, bucket="chart-landing"
) -> dict:
    """Build an `arrival_events` row with an S3 notification for the given object keys."""
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(k)}}}
        for k in object_keys
    ]
    body = json.dumps({"Records": records})
    return {"message_id": message_id, "received_at": received_at, "body": body}


def csv_text(*records) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


# Low cardinality makes ties common. The values target edge cases in casting, escaping and ordering.
_TEXTS = [
    None,
    "",
    " pad ",
    "a,b",
    "x\ry",
    "end\\",
    "LIVE show",
    "lİve",
    "é",
    "😀",
    "\uffee",
    "#1",
]
_REGIONS = ["us", "us", "us", "ca", "gb", "in", "US", "01", "a b/c%é", ""]
_INVALID_DATES = [
    None,
    "",
    "24.30.02",
    "24.5.1",
    " 24.05.01",
    "2024-01-05",
    "24.05.01\n",
    "٢٤.٠٥.٠١",
]
_TIMESTAMPS = [
    None,
    "",
    "2024-01-05",
    "2024-01-05T24:00:00Z",
    "2024-02-30T01:00:00Z",
    "2024-01-05T06:07:08.1234567Z",
    "2023-12-31T23:59:59.999999Z",
    "2024-01-02T06:07:08Z",
    "2024-01-25T06:07:08.5Z",
    "2024-03-10T02:30:00Z",
]
_TAGS = [
    None,
    "",
    "[none]",
    "a|b|c",
    " A | b ||[NONE]",
    "b|B|É|d",
    "c|é|a",
    "a\t|e",
    "e|d|c|b|a",
]
_COUNTS = [None, 0, 0, 1, 7, 7, 250, -3, 5_000_000_000]
_NUMERIC_STRINGS = [
    "3",
    "7",
    "7",
    "+7",
    " 7\t",
    "007",
    "-7",
    "",
    " ",
    None,
    "None",
    "7.5",
    "7\x00",
    "٧",
]
_NUMERIC_STRINGS += ["9223372036854775808", "True"]
_BOOLEAN_STRINGS = [
    "True",
    "False",
    "False",
    "false",
    " TRUE ",
    "t",
    "1",
    "yes",
    "",
    None,
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp around the end of January, or one in the Los Angeles DST gap in March."""
    if rng.random() < 0.05:
        return datetime(2024, 3, 10, 2, 30)
    return datetime(2024, 1, 29) + timedelta(hours=12 * rng.randrange(12))


def _random_trending_date(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_DATES)
    return format_chart_date(
        date(2024, 1, 1) + timedelta(rng.choice([0, 1, 2, 8, 9, 22, 29, 30, 31, 32]))
    )


def _generate_statistics(rng: random.Random) -> list[dict]:
    def make_row() -> dict:
        video_index = rng.randrange(40)
        return snapshot(
            rng.choice([f"v{video_index}"] * 8 + ["hot"] * 4 + ["V1", "", None]),
            _random_trending_date(rng),
            rng.choice(_REGIONS),
            _random_timestamp(rng),
            title=rng.choice(_TEXTS),
            channel_title=rng.choice(
                [f"c{video_index // 3}"] * 30 + _TEXTS[:2] + [f"c{video_index}"]
            ),
            category_id=rng.choice([None, 3, 3, 7, 10, 99]),
            publish_time=rng.choice(_TIMESTAMPS),
            tags=rng.choice([_TAGS[video_index % len(_TAGS)]] * 20 + _TAGS),
            description=rng.choice([*_TEXTS, 'say "hi"\n']),
            comments_disabled=rng.choice([None, True, False, False]),
            ratings_disabled=rng.choice([None, True, False, False]),
            **{
                name: rng.choice(_COUNTS)
                for name in ("views", "likes", "dislikes", "comment_count")
            },
        )

    rows = [make_row() for _ in range(900)]
    return (
        rows
        + rows[:60]
        + [snapshot(video_id, "24.15.01") for video_id in ("", "hot", "v1")]
    )


def _generate_raw_statistics(rng: random.Random) -> list[dict]:
    def make_row() -> dict:
        numeric_strings = rng.choice([_NUMERIC_STRINGS, _NUMERIC_STRINGS[:4]])
        numeric_columns = ("category_id", "views", "likes", "dislikes", "comment_count")
        boolean_columns = (
            "comments_disabled",
            "ratings_disabled",
            "video_error_or_removed",
        )
        return raw_row(
            rng.choice(
                [f"v{rng.randrange(45)}"] * 6 + ["hot"] * 3 + ["video_id", "", None]
            ),
            _random_trending_date(rng),
            rng.choice(_REGIONS),
            _random_timestamp(rng),
            title=rng.choice(_TEXTS),
            channel_title=rng.choice(_TEXTS),
            **{name: rng.choice(numeric_strings) for name in numeric_columns},
            **{name: rng.choice(_BOOLEAN_STRINGS) for name in boolean_columns},
        )

    rows = [make_row() for _ in range(400)]
    return rows + rows[:20]


def _sample_fields(rng: random.Random, fields: dict) -> dict:
    return {key: value for key, value in fields.items() if rng.random() < 0.85}


def _generate_pages(rng: random.Random) -> list[dict]:
    def make_item() -> dict:
        count_fields = ("viewCount", "likeCount", "dislikeCount", "commentCount")
        values = ["12", "12", 12, 2.5, "n/a", None, " 4 "]
        snippet = {
            "title": rng.choice([*_TEXTS, 'a "b"\nc']),
            "categoryId": rng.choice(["3", 7, "10", "99", "x"]),
            "tags": rng.choice([[], ["a", 'b"'], None]),
            "thumbnails": rng.choice([{}, {"default": {"url": "u", "width": 120}}]),
        }
        statistics = _sample_fields(
            rng, {name: rng.choice(values) for name in count_fields}
        )
        return _sample_fields(
            rng,
            {
                "id": rng.choice(["a", "b", 'b"', "", None]),
                "snippet": _sample_fields(rng, snippet),
                "statistics": rng.choice([statistics] * 6 + [{}, None]),
            },
        )

    def make_body() -> object:
        token = rng.choice(["p", "q", "r", "s", "", None, 5])
        payload = _sample_fields(
            rng, {"nextPageToken": token, "items": [make_item() for _ in range(3)]}
        )
        return rng.choice(
            [payload] * 12 + [None, "", "<html>", "[{}]", json.dumps(payload)[:-1]]
        )

    return [
        make_page_row(
            page_id,
            make_body(),
            run_id=rng.randrange(5),
            region_code=rng.choice(["US", "US", "US", "CA", "GB", "us"]),
            fetched_at=_random_timestamp(rng),
            page_token=rng.choice([None, None, "p", "q", "r", ""]),
            http_status=rng.choice([200] * 8 + [429, 500]),
        )
        for page_id in range(220)
    ]


def _generate_documents(rng: random.Random) -> list[dict]:
    def make_item() -> object:
        snippet = {
            "title": rng.choice([*_TEXTS, 5]),
            "assignable": rng.choice([True, "true"]),
        }
        fields = {
            "id": rng.choice([3, "3", "7", 10, 11, "us", "ca", None]),
            "snippet": _sample_fields(rng, snippet),
            "extra": rng.choice(
                [{}, None, {"deep": {"er": {"and": {"deeper": 1}}}}, [1], 0.5]
            ),
        }
        return rng.choice([_sample_fields(rng, fields)] * 9 + ["loose"])

    prefixes = [
        "categories/region=us/",
        "categories/region=nz/",
        "categories/",
        "regions/",
    ]
    return [
        make_document_row(
            f"{rng.choice(prefixes)}{index} a+b%é.json",
            rng.choice(
                [{"items": [make_item() for _ in range(4)]}] * 8
                + [{}, {"items": []}, "", "{"]
            ),
            _random_timestamp(rng),
        )
        for index in range(40)
    ]


def _generate_landing_files(rng: random.Random) -> list[dict]:
    timestamps = [
        "240129000000_",
        "240310023000_",
        "240230000000_",
        "2401290000001_",
        "",
    ]
    prefixes = ["region=us/", "region=US/", "region=ca/deeper/", "region=/", "other/"]
    record = ["é"] * len(LANDING_COLUMNS)
    return [
        make_landing_file_row(
            f"{rng.choice(prefixes)}{rng.choice(timestamps)}{index}.csv",
            csv_text(LANDING_COLUMNS, *[record] * rng.randrange(3)),
            _random_timestamp(rng),
        )
        for index in range(40)
    ]


def _generate_arrival_events(rng: random.Random, objects: list[dict]) -> list[dict]:
    delays = [-1, 0, 0.999, 90.5, 3600, 3600.001, 900_000]
    events = []
    for message_id in range(120):
        sampled_objects = rng.sample(
            [*objects, {"object_key": "gone", "landed_at": NOON}], rng.choice([1, 2])
        )
        event = make_arrival_event_row(
            message_id,
            *(entry["object_key"] for entry in sampled_objects),
            received_at=sampled_objects[0]["landed_at"]
            + timedelta(seconds=rng.choice(delays)),
            bucket=rng.choice(["chart-landing"] * 8 + ["other", None]),
        )
        malformed_bodies = [
            "{}",
            "[]",
            '{"Records": []}',
            '{"Records": [1, {}]}',
            event["body"][:-2],
        ]
        events.append(
            event | {"body": rng.choice([event["body"]] * 30 + malformed_bodies)}
        )
    return events + [
        event | {"received_at": _random_timestamp(rng)} for event in events[:20]
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small version of every input table, with the edge cases its data contract allows."""
    rng = random.Random(seed)
    documents = _generate_documents(rng)
    files = _generate_landing_files(rng)
    lines = ["US", " CA\r", "\xa0GB\u3000", "", "\t", "US", "us", "# note", "NZ"]
    return {
        "video_statistics": _generate_statistics(rng),
        "raw_statistics": _generate_raw_statistics(rng),
        "chart_pages": _generate_pages(rng),
        "dimension_docs": documents,
        "landing_files": files,
        "arrival_events": _generate_arrival_events(rng, documents + files),
        "video_categories": [
            {
                "category_id": rng.choice([None, 3, 7, 10, 100]),
                "category_title": rng.choice(_TEXTS),
                "region": rng.choice([None, *_REGIONS[2:]]),
                "loaded_at": _random_timestamp(rng),
            }
            for _ in range(50)
        ],
        "chart_regions": [
            {"region": rng.choice([None, *_REGIONS]), "region_name": rng.choice(_TEXTS)}
            for _ in range(12)
        ],
        "region_list_lines": [
            {"line_no": 2 * index + 1, "line_text": text}
            for index, text in enumerate(lines)
        ],
    }
