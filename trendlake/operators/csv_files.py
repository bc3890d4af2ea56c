"""Parse a DataFrame of whole CSV files into records, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.csv import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    csv_value,
    is_valid_record,
)

_RECORD_COLUMNS = ("record_no", "record", "is_whole")


def split_csv_files(files_df: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Replace each file's text with its `header` names and data `records`."""
    split_df = files_df.select(
        "*", with_pushdown_barrier(split_csv_records(F.col(text_col))).alias("records")
    ).drop(text_col)
    return split_df.withColumns(
        {
            "header": parse_csv_header(F.get("records", 0)),
            "records": F.slice("records", 2, F.size("records")),
        }
    )


def explode_records(
    files_df: DataFrame, columns: Sequence[str], *, empty_is_null: bool = False
) -> DataFrame:
    """Explode split files into one row per record, with its number, raw text and `is_whole` validity flag.

    A record is valid if its quotes are closed and its field count matches the header. Valid records
    get a string value for each of `columns`. Duplicate header names use the first occurrence, and
    missing columns are null. With `empty_is_null`, only a quoted field can be ''.
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in ("header", "records")
    ]
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in columns)
    )
    records_df = (
        files_df.select(
            *passthrough_cols,
            "records",
            F.size("header").alias("width"),
            with_pushdown_barrier(positions).alias("at")
        )
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .filter(F.col("record").isNotNull())
        .select(
            "*",
            with_pushdown_barrier(split_csv_fields(F.col("record"))).alias("fields"),
        )
        .withColumn("is_whole", is_valid_record(F.col("fields"), F.col("width")))
    )

    def parse_field(position: Column) -> Column:
        field = F.get("fields", position)
        return (
            F.when(field != "", csv_value(field)) if empty_is_null else csv_value(field)
        )

    # Unquote in one transform. Inlining it into each downstream cast would generate code too large to compile.
    parsed_df = records_df.withColumn(
        "texts",
        with_pushdown_barrier(
            F.when(F.col("is_whole"), F.transform("at", parse_field))
        ),
    )
    values = (F.get("texts", index).alias(name) for index, name in enumerate(columns))
    return parsed_df.select(*passthrough_cols, *_RECORD_COLUMNS, *values)


def parse_valid_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid records of split files, with a string column for each of `columns`."""
    return explode_records(files_df, columns).filter("is_whole").drop(*_RECORD_COLUMNS)


def explode_csv_cells(files_df: DataFrame) -> DataFrame:
    """Explode the valid records of split files into one row per field, with `name`, `text` and header `width`.

    Each header name also yields a row with null text. Duplicate names use the first occurrence.
    """
    unique_names = F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )
    record = F.col("record")
    fields = F.col("fields")
    width = F.col("width")
    cells = F.when(record.isNull(), F.array_repeat(record, width))
    return (
        files_df.select(
            "records",
            F.size("header").alias("width"),
            with_pushdown_barrier(unique_names).alias("names"),
        )
        .withColumn(
            "record", F.explode(F.array_prepend("records", F.lit(None).cast("string")))
        )
        .withColumn("fields", with_pushdown_barrier(split_csv_fields(record)))
        .select(
            "names",
            "width",
            F.posexplode_outer(cells.when(is_valid_record(fields, width), fields)),
        )
        .select(
            F.get("names", F.col("pos")).alias("name"),
            csv_value(F.col("col")).alias("text"),
            "width",
        )
        .filter(F.col("name").isNotNull())
    )
