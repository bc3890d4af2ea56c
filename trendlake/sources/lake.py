"""Storage locations and catalog names for job tables and checkpoints."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trendlake.session import get_checkpoint_dir
from trendlake.sources import catalog
from trendlake.sources.bucketed import resolve_bucketed_table
from trendlake.sources.formats import PARQUET, FileFormat
from trendlake.sources.storage import Storage
from trendlake.sources.table import Table


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


class Lake:
    """A root directory with one subdirectory per table, and the catalog database they are registered in."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self.spark = spark
        self.root = Storage(spark, root).qualified_root()
        self.database = _validate_name(database)
        catalog.create_database(spark, database, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared checkpoint directory. Jobs use one by default."""
        name = f"trendlake_{uuid4().hex}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", name)

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.database}.{_validate_name(table)}"

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        schema: StructType | None = None,
    ) -> Table:
        """Return a handle to a table in this lake, which need not exist yet."""
        path = f"{self.root}/{name}"
        return Table(
            self.spark, self.name(name), path, tuple(partition_by), file_format, schema
        )

    def stored_table(self, name: str) -> Table:
        """Return a handle to an existing table, inferring its layout from its files."""
        return resolve_bucketed_table(
            Table.found_at(self.spark, self.name(name), f"{self.root}/{name}")
        )

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{_validate_name(job)}"
