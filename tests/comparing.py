"""Helpers for comparing job output with reference results from DuckDB or plain Python."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.schemas import INPUT_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def to_local_path(path: str) -> Path:
    """Convert a Spark path or file URI to a local path."""
    return Path(unquote(urlparse(path).path))


def query_duckdb_table(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(sql: str, data_dir: str | Path) -> list[dict]:
    return query_duckdb_table(sql, data_dir).to_pylist()


def _row_sort_key(row: Mapping) -> list[str]:
    non_float_keys = [
        repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
    ]
    return non_float_keys + [
        f"{row[name]:.6e}" for name in sorted(row) if isinstance(row[name], float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
