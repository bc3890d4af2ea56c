"""Running Python on the executors, over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.functions.columns import column
from trendlake.session import ship_library

# A task works on about this much text at a time, or on one text if that is longer.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_session(spark: SparkSession) -> None:
    """Ship the library, and have the session send Python no more than a slice at a time.

    Spark's own batches are up to 16 times as large, and are held in the JVM, off its heap and in Python.
    """
    ship_library(spark)
    spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def _release_memory() -> None:
    """Workers outlive their tasks, and Arrow would otherwise keep the most that any of them needed."""
    pa.default_memory_pool().release_unused()


def sanitize_text(name: str) -> Column:
    """A text column as the operators read it: valid UTF-8, and empty in place of null."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut texts into consecutive parts of about `max_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` holds about `max_bytes`."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[part] for part in slice_by_bytes(batch["text"], max_bytes)
            )
        _release_memory()


def map_batches(
    rows: DataFrame, function: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """`mapInArrow` for functions of this library."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator], Iterator[dict]], schema: str
) -> DataFrame:
    """`map_batches` for work that cannot be done on arrays: from a task's tuples to rows by column name.

    Results are sent on whenever a new batch has been begun, so they take about as much room as one.
    """
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_begun = 0

        def tuples() -> Iterator[tuple]:
            nonlocal n_begun
            for batch in batches:
                n_begun += 1
                yield from zip(*(values.to_pylist() for values in batch.columns))
                _release_memory()

        for _, results in groupby(function(tuples()), lambda _: n_begun):
            yield pa.RecordBatch.from_pylist(list(results), layout)

    by_row.__name__ = function.__name__
    return map_batches(rows, by_row, schema)


def text_function(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Turn a function of an array of texts, and of further arrays, into one of columns."""
    _configure_session(spark)

    def in_slices(*arrays):
        _release_memory()
        parts = slice_by_bytes(arrays[0], SLICE_BYTES // 2)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in parts]
        )

    in_slices.__name__ = getattr(function, "__name__", "text_function")
    # Otherwise a filter on the result would have Spark compute it a second time.
    return F.arrow_udf(in_slices, return_type).asNondeterministic()


def get_ddl_type(rows: DataFrame, name: str) -> str:
    """The type of a column, for the schema of a function that passes it through."""
    return rows.schema[name].dataType.simpleString()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of `rows` has."""
    taken = {existing.lower() for existing in rows.columns}
    while name in taken:
        name += "_"
    return name
