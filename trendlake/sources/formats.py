"""File formats used by the lake, with read and write options that preserve text exactly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Equality ignores the write options."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows on `column` into `count` buckets and sorts each file by `sort_by`."""

    column: str
    count: int
    sort_by: Sequence[str]


PARQUET = FileFormat("parquet")

JSON = FileFormat("json", read_options={"mode": "FAILFAST"})

# Use LF as the only line separator, so carriage returns inside values are preserved.
TEXT_LINES = FileFormat("text", {"lineSep": "\n"}, {"lineSep": "\n"})

# UTF-8 with a header, CRLF, minimal quoting and doubled quotes. Spark's defaults would trim
# whitespace, treat backslashes and NUL as escapes, split records at carriage returns and ignore a
# header that lists the columns in a different order.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
LANDING_CSV = FileFormat(
    "csv",
    read_options={**_CSV_DIALECT, "multiLine": "true", "enforceSchema": "false"},
    write_options={
        **_CSV_DIALECT,
        "lineSep": "\r\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

FORMATS_BY_SUFFIX = {
    "parquet": PARQUET,
    "json": JSON,
    "txt": TEXT_LINES,
    "csv": LANDING_CSV,
}
