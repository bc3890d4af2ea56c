"""In-place catalog registration of landed files, regardless of their file names.

The `landed_files` table has one row per file and one partition per directory. Spark's readers skip names
that start with '_' or '.', and Hadoop cannot open names containing a colon. Each region with such files gets
a fallback table that reads only those files through Arrow. The `landed_texts` view is the union of all these
tables. Filtering it by region prunes partitions and skips the other regions' fallback tables.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from trendlake.functions.columns import quote_text
from trendlake.functions.keys import extract_key_region
from trendlake.operators.joins import INPUT_FILE
from trendlake.session import register_source
from trendlake.sources import catalog
from trendlake.sources.executor_files import (
    resolve_file_system,
    iter_entry_files,
    list_files,
)
from trendlake.sources.formats import FileFormat
from trendlake.sources.inputs import (
    BINARY_FILE_SCHEMA,
    is_object_input,
    read_input,
    register_input,
)
from trendlake.sources.lake import Lake
from trendlake.sources.storage import Storage

# Keys that Spark would skip or fail on, and Hadoop's checksum sidecar files.
_UNSUPPORTED_KEY_PATTERN = r"(^|/)[._]|:|\._COPYING_(/|$)"
_CHECKSUM_KEY_PATTERN = r"(^|/)\.[^/]*\.crc$"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_BYTES = 128 << 20


@dataclass
class _KeysPartition(InputPartition):
    keys: list[str]


class _FallbackFileReader(DataSourceReader):
    def __init__(self, root: str, region: str) -> None:
        self._root, self._region = root, region

    def partitions(self) -> list[_KeysPartition]:
        partitions, n_bytes = [_KeysPartition([])], 0
        for key, file in iter_entry_files(
            *resolve_file_system(self._root), f"region={self._region}"
        ):
            if re.search(_UNSUPPORTED_KEY_PATTERN, key) and not re.search(
                _CHECKSUM_KEY_PATTERN, key
            ):
                if n_bytes >= _PARTITION_BYTES:
                    partitions.append(_KeysPartition([]))
                    n_bytes = 0
                partitions[-1].keys.append(key)
                n_bytes += file.size
        return partitions

    def read(self, partition: _KeysPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(self._root)
        for key in partition.keys:
            with filesystem.open_input_file(f"{root}/{key}") as file:
                yield pa.record_batch({"object_key": [key], "content": [file.read()]})


def _fallback_files_sql(lake: Lake, root: str, region: str) -> str:
    """Register a fallback table for a region's files that Spark cannot read natively, and return a SELECT on it."""
    source_name = (
        f"unusual_landed_files_{sha256(f'{root}/{region}'.encode()).hexdigest()[:16]}"
    )

    # Spark does not pass catalog table options to a Python reader, so each table needs its own data source.
    class FallbackFileSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "object_key string, content binary"

        def reader(self, schema: StructType) -> _FallbackFileReader:
            return _FallbackFileReader(root, region)

    register_source(lake.spark, FallbackFileSource)
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {lake.name(source_name)} USING {source_name}"
    )
    return f"SELECT {quote_text(region)}, object_key, object_key, content FROM {lake.name(source_name)}"


def _list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder).filter(
        ~F.col("object_key").rlike(_CHECKSUM_KEY_PATTERN)
    )


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the `object_key`, `landed_at` and `n_bytes` of all landed files without opening any raw file."""
    if is_object_input(spark, data_dir, "landing_files"):
        return _list_data_files(spark, f"{data_dir}/landing_files")
    n_bytes = F.octet_length("csv_text").cast("bigint").alias("n_bytes")
    return read_input(spark, data_dir, "landing_files").select(
        "object_key", "landed_at", n_bytes
    )


def register_landing_folder(lake: Lake, folder: str) -> str:
    """Register or refresh the landing area in `folder` and return the name of its `landed_texts` view.

    The view exposes `region`, `object_key`, `input_file` and `csv_text` for all files in region directories,
    plus any other non-hidden CSV files with a null region. Registration only lists files. If any have names
    that Spark does not support, every session must call this function before reading the view.
    """
    spark = lake.spark
    table_name = lake.name("landed_files")
    root = Storage(lake.spark, folder).qualified_root()
    if not spark.catalog.tableExists(table_name):
        schema = StructType.fromDDL(
            f"{BINARY_FILE_SCHEMA}, region string, folder string"
        )
        catalog.create_table(
            spark,
            table_name,
            root,
            schema,
            ("region", "folder"),
            FileFormat("binaryFile"),
        )
    key = F.col("object_key")
    files_df = _list_data_files(spark, root).filter(F.col("n_bytes") > 0)
    parent_dir = F.when(
        ~key.rlike(_UNSUPPORTED_KEY_PATTERN), F.regexp_extract(key, "(?s)(.*/)", 1)
    )
    region_dirs = (
        files_df.select(extract_key_region(key), parent_dir).distinct().collect()
    )
    partition_locations = {
        f"region={quote(region or _HIVE_DEFAULT_PARTITION, '')}/folder={quote(f'/{prefix}', '')}": f"{root}/{prefix}"
        for region, prefix in region_dirs
        if prefix is not None
    }
    catalog.add_partitions_at(spark, table_name, partition_locations)

    fallback_regions = sorted(
        region for region, prefix in region_dirs if region and prefix is None
    )
    native_sql = f"""
        SELECT region, substr(concat(folder, substring_index(path, '/', -1)), 2) AS object_key,
               _metadata.file_path AS {INPUT_FILE}, content
        FROM {table_name}
        WHERE _metadata.file_name NOT RLIKE {quote_text(_UNSUPPORTED_KEY_PATTERN)}
          AND (region IS NOT NULL OR endswith(path, '.csv'))"""
    union_sql = " UNION ALL ".join(
        [
            native_sql,
            *(_fallback_files_sql(lake, root, code) for code in fallback_regions),
        ]
    )
    text_expr = "make_valid_utf8(CAST(content AS STRING)) AS csv_text"
    view_sql = (
        f"SELECT region, object_key, {INPUT_FILE}, {text_expr} FROM ({union_sql})"
    )
    return catalog.create_view_from_sql(spark, lake.name("landed_texts"), view_sql)


def register_landed_texts(lake: Lake, data_dir: str) -> str:
    """Register the `landed_texts` view over either raw files or a Parquet table, and return its name."""
    if is_object_input(lake.spark, data_dir, "landing_files"):
        return register_landing_folder(lake, f"{data_dir}/landing_files")
    columns = {
        "region": "nullif(regexp_extract(object_key, '^region=([^/]+)/', 1), '')",
        "object_key": "object_key",
        INPUT_FILE: "_metadata.file_path",
        "csv_text": "csv_text",
    }
    table_name = register_input(lake, data_dir, "landing_files")
    return catalog.create_view(
        lake.spark, lake.name("landed_texts"), table_name, columns
    )
