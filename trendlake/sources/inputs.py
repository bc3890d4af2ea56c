"""Batch and streaming readers for the input datasets.

The data directory stores each input table as `<name>.parquet`, either a single file or a directory
of files. Landed CSV files and JSON documents may instead be stored as raw files under the
`landing_files` and `dimension_docs` directories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.keys import relative_file_key
from trendlake.operators.joins import INPUT_FILE, filter_by_keys
from trendlake.schemas import INPUT_SCHEMAS
from trendlake.session import ensure_parallelism
from trendlake.sources import catalog
from trendlake.sources.lake import Lake
from trendlake.sources.storage import Storage
from trendlake.sources.table import Table

# Inputs that can be stored as raw files, mapped to their glob pattern and text column.
OBJECT_INPUTS = {
    "landing_files": ("*.csv", "csv_text"),
    "dimension_docs": ("*.json", "body"),
}

# Cap the micro-batch size so that a large backlog is processed incrementally. New files are
# picked up no matter how old their modification time is.
_STREAM_OPTIONS = {"maxBytesPerTrigger": str(512 << 30), "maxFileAge": "36500d"}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def is_object_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input is stored as raw files rather than as a Parquet table."""
    return name in OBJECT_INPUTS and Storage(spark, data_dir).is_folder(name)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema."""
    if is_object_input(spark, data_dir, name):
        return read_objects(spark, f"{data_dir}/{name}", *OBJECT_INPUTS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with one response or file per row, partitioned for parsing on all cores."""
    return ensure_parallelism(read_input(spark, data_dir, name))


def with_input_file(scan_df: DataFrame) -> DataFrame:
    """Add an `input_file` column so that filtering by key can skip files with no matching rows."""
    return scan_df.withColumn(INPUT_FILE, F.col("_metadata.file_path"))


def list_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the `input_file`, `n_bytes` and `modified_at` of an input's current files without opening them."""
    if is_object_input(spark, data_dir, name):
        path = f"{data_dir}/{name}"
        pattern = OBJECT_INPUTS[name][0]
    else:
        path, pattern = input_path(data_dir, name), "*"
    reader = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files_df = reader.load(
        path,
        pathGlobFilter=pattern,
        recursiveFileLookup="true",
        ignoreMissingFiles="true",
    )
    return files_df.select(
        F.col("_metadata.file_path").alias(INPUT_FILE),
        F.col("_metadata.file_size").alias("n_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_documents_with_input_file(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read like `read_documents`, adding `input_file` for jobs that need only a subset of the rows."""
    return ensure_parallelism(with_input_file(read_input(spark, data_dir, name)))


def read_objects_by_key(
    spark: SparkSession, data_dir: str, name: str, keys_df: DataFrame
) -> DataFrame:
    """Read the objects whose `object_key` is in `keys_df`, without reading the text of other files."""
    return filter_by_keys(
        read_documents_with_input_file(spark, data_dir, name), keys_df
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input as a stream that picks up files as they are added."""
    if is_object_input(spark, data_dir, name):
        return read_objects(
            spark, f"{data_dir}/{name}", *OBJECT_INPUTS[name], as_stream=True
        )
    path = input_path(data_dir, name)
    if not Storage(spark, path).is_folder():
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**_STREAM_OPTIONS)
        .parquet(path)
    )


def register_input(lake: Lake, data_dir: str, name: str) -> str:
    """Register an input as an external table in the lake and return its qualified name.

    The table is partitioned by region if the input has `region=` directories.
    """
    spark, table_name = lake.spark, lake.name(name)
    storage = Storage(spark, input_path(data_dir, name))
    is_partitioned = any(entry.startswith("region=") for entry in storage.entries())
    schema = read_input(spark, data_dir, name).schema
    catalog.drop_external_table(spark, table_name)
    Table(
        spark,
        table_name,
        storage.qualified_root(),
        ("region",) if is_partitioned else (),
    ).register(schema)
    return table_name


def read_objects(
    spark: SparkSession,
    folder: str,
    pattern: str,
    text_column: str,
    *,
    as_stream: bool = False,
) -> DataFrame:
    """Read each matching UTF-8 file under `folder` as one row with `object_key`, `landed_at` and its text.

    Like all Spark file sources, this skips empty and hidden files.
    """
    reader = spark.readStream.options(**_STREAM_OPTIONS) if as_stream else spark.read
    binary_reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    root = Storage(spark, folder).qualified_root()
    since_epoch = F.make_dt_interval(
        secs=F.col("modificationTime").cast("decimal(18, 6)")
    )
    return binary_reader.load(
        folder, pathGlobFilter=pattern, recursiveFileLookup="true"
    ).select(
        relative_file_key(root).alias("object_key"),
        (_epoch() + since_epoch).alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias(text_column),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file, such as the region list, into rows with a one-based `line_no` and `line_text`."""
    lines = F.regexp_extract_all("value", F.lit(r"(?!\z)([^\n]*+)\n?"), 1)
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("position", "line_text"))
        .select((F.col("position") + 1).cast("bigint").alias("line_no"), "line_text")
    )


def split_by_arrival(
    df: DataFrame, arrival_column: str, n_windows: int
) -> list[DataFrame]:
    """Split a backlog into equal-length arrival time windows, assigning each row to exactly one."""
    seconds = (F.col(arrival_column) - _epoch()).cast("bigint")
    min_seconds, max_seconds = (
        bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    window_index = F.coalesce(
        F.floor((seconds - min_seconds) * n_windows / (max_seconds - min_seconds + 1)),
        F.lit(0),
    )
    return [df.filter(window_index == index) for index in range(n_windows)]


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
