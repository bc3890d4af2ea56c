"""A reader for JSON Lines files of any size, in which a malformed line does not affect other lines.

Spark's JSON reader requires a schema, expands a top-level array into multiple rows and ignores anything
after a line's first value. Files are therefore read as plain text, and each line is parsed independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.casts import is_full_match
from trendlake.functions.keys import relative_file_key
from trendlake.operators.documents import parse_objects
from trendlake.session import ensure_parallelism
from trendlake.sources.formats import TEXT_LINES
from trendlake.sources.storage import Storage


def read_json_lines(
    spark: SparkSession, folder: str, pattern: str = "*.jsonl*"
) -> DataFrame:
    """Return one row per non-blank line, with its `source_file`, raw `line` and parsed variant `value`.

    The value is null unless the entire line is a single JSON object. LF is the only line separator.
    Uncompressed and bzip2 files are splittable; each gzip file is read by a single task.
    """
    reader = spark.read.options(
        **TEXT_LINES.read_options, pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    lines_df = reader.text(folder).select(
        relative_file_key(Storage(spark, folder).qualified_root()).alias("source_file"),
        F.make_valid_utf8("value").alias("line"),
    )
    return parse_objects(
        ensure_parallelism(lines_df.filter(~is_full_match(F.col("line"), "[ \t]*+"))),
        F.col("line"),
        "value",
    )
