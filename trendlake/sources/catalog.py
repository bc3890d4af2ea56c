"""Helpers for registering external tables in the catalog and keeping their metadata in sync."""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trendlake.functions.columns import quote_name, quote_text
from trendlake.sources.formats import BucketSpec, FileFormat
from trendlake.sources.storage import Storage


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _column_signatures(schema: StructType) -> set[tuple]:
    return {
        (field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for field in schema
    }


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at a fully qualified path, raising if it already exists at another location."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {quote_text(path)}"
    )
    location = unquote(spark.catalog.getDatabase(name).locationUri)
    if Storage(spark, location).qualified_root() != path:
        raise ValueError(f"The database {name} lies at {location}, not at {path}")


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    file_format: FileFormat,
    buckets: BucketSpec | None = None,
) -> None:
    """Create an external table at `path`."""
    statement = f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {file_format.source}"
    if file_format.read_options:
        options = (
            f"{key} {quote_text(value)}"
            for key, value in file_format.read_options.items()
        )
        statement += f" OPTIONS ({', '.join(options)})"
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
    if buckets:
        sort_columns = ", ".join(map(quote_name, buckets.sort_by))
        statement += (
            f" CLUSTERED BY ({quote_name(buckets.column)}) SORTED BY ({sort_columns})"
        )
        statement += f" INTO {buckets.count:d} BUCKETS"
    spark.sql(f"{statement} LOCATION {quote_text(path)}")


def drop_external_table(
    spark: SparkSession, name: str, unless_like: StructType | None = None
) -> None:
    """Drop an external table, unless its columns match `unless_like`. Data files are not deleted."""
    if not spark.catalog.tableExists(name):
        return
    if unless_like and _column_signatures(
        spark.table(name).schema
    ) == _column_signatures(unless_like):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table, so dropping it would delete its files"
        )
    spark.sql(f"DROP TABLE {name}")


def check_same_types(
    name: str, existing_schema: StructType, incoming_schema: StructType
) -> None:
    """Raise TypeError if an incoming column's type conflicts with the table's existing schema."""
    existing_types = _column_types(existing_schema)
    for column, data_type in _column_types(incoming_schema).items():
        if existing_types.get(column, data_type) != data_type:
            raise TypeError(
                f"{name}.{column} is {existing_types[column]}, not {data_type}"
            )


def add_new_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add missing columns to the table and refresh it. New columns read as null in older files."""
    existing_types = _column_types(spark.table(name).schema)
    new_columns = StructType(
        [field for field in schema if field.name.lower() not in existing_types]
    )
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )
    spark.catalog.refreshTable(name)


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Register new partition directories and drop partitions whose directories no longer exist."""
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    assignments = (
        f"{quote_name(column)} = {quote_text(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def change_partitions(
    spark: SparkSession, name: str, added: Collection[str], gone: Collection[str]
) -> None:
    """Add and drop partitions, given as Hive-style paths such as 'region=us/load_id=7'."""
    if added:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, added))}"
        )
    if gone:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_spec, gone))}"
        )


def add_partitions_at(
    spark: SparkSession, name: str, locations: Mapping[str, str]
) -> None:
    """Add partitions at custom locations, keyed by Hive-style path. Existing partitions are unchanged."""
    clauses = [
        f"{_partition_spec(partition)} LOCATION {quote_text(path)}"
        for partition, path in locations.items()
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    spark.catalog.refreshTable(name)


def point_partition_at(
    spark: SparkSession, name: str, partition: str, path: str
) -> None:
    """Set a partition's location in a single catalog update, without moving any files."""
    spark.sql(
        f"ALTER TABLE {name} {_partition_spec(partition)} SET LOCATION {quote_text(path)}"
    )


def get_table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """Return the value of a table property, or None if it is not set."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(key)


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({quote_text(key)} = {quote_text(value)})"
    )


def create_view_from_sql(spark: SparkSession, name: str, statement: str) -> str:
    """Create or replace a view and return its name."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return name


def create_view(
    spark: SparkSession,
    name: str,
    table: str,
    columns: Mapping[str, str],
    where: str = "true",
) -> str:
    """Create or replace a view over `table` from a mapping of column names to SQL expressions."""
    select_list = ", ".join(
        f"{sql} AS {quote_name(column)}" for column, sql in columns.items()
    )
    return create_view_from_sql(
        spark, name, f"SELECT {select_list} FROM {table} WHERE {where}"
    )
