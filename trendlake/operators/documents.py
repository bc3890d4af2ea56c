"""Parse a column of complete JSON documents.

Duplicate keys resolve to the last value. Spark only allows this through a session config, so these
functions enable it as a side effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.json import (
    escape_number_markers,
    is_json_object,
    preserve_number_literals,
)


def _parse_json_column(
    df: DataFrame,
    text: Column,
    schema: str,
    output_col: str,
    marks: bool,
    as_written: bool,
) -> DataFrame:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value. To detect trailing content, wrap the document
    # in an array with its hash as the second element, which input that closes the array early cannot forge.
    source = F.col(f"{output_col}.source")
    checksum = F.col(f"{output_col}.seal")
    document = F.get(f"{output_col}.parsed", 0)
    payload = F.struct(
        (escape_number_markers(text) if marks else text).alias("source"),
        F.xxhash64(text).alias("seal"),
    )
    prepared = preserve_number_literals(source) if as_written else source
    wrapped = F.concat(
        F.lit("["), prepared, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed = F.try_parse_json(wrapped).try_cast("array<variant>")
    checksum_matches = (F.size(f"{output_col}.parsed") == 2) & (
        F.get(f"{output_col}.parsed", 1).try_cast("bigint") == checksum
    )
    return (
        df.select("*", with_pushdown_barrier(payload).alias(output_col))
        .withColumn(
            output_col,
            with_pushdown_barrier(F.struct(parsed.alias("parsed"), checksum)),
        )
        .withColumn(
            output_col,
            with_pushdown_barrier(
                F.when(
                    checksum_matches & is_json_object(document),
                    document.try_cast(schema),
                )
            ),
        )
    )


def parse_documents(
    df: DataFrame,
    text: Column,
    schema: str,
    output_col: str,
    *,
    as_written: bool = True,
) -> DataFrame:
    """Parse `text` into a struct column with the given schema; null unless it is a single JSON object.

    Unlike with `from_json`, a value that does not match the schema becomes null without affecting
    sibling fields. Read the variant leaves with `trendlake.functions.json`. Jobs that never convert
    numbers to strings can disable `as_written` to save a pass over the text.
    """
    return _parse_json_column(
        df, text, schema, output_col, marks=True, as_written=as_written
    )


def parse_objects(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into a plain variant column that is safe to store; null unless it is a single JSON object."""
    return _parse_json_column(
        df, text, "variant", output_col, marks=False, as_written=False
    )
