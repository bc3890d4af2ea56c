"""Tables bucketed by the hash of one column, so that joins on that column avoid a shuffle."""

import json
from dataclasses import asdict, dataclass, fields
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.columns import column
from trendlake.sources import catalog
from trendlake.sources.formats import BucketSpec
from trendlake.sources.storage import Storage
from trendlake.sources.table import Table


def _note(table: Table) -> tuple[Storage, str]:
    parent, _, name = table.path.rpartition("/")
    return Storage(table.spark, f"{parent}/.buckets"), f"{name}.json"


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A table registered as bucketed in the catalog. All write modes preserve the bucketing."""

    buckets: BucketSpec

    def _declare(self, name: str, path: str, schema: StructType) -> None:
        layout = (self.partition_by, self.file_format, self.buckets)
        catalog.create_table(self.spark, name, path, schema, *layout)

    def _save(self, df: DataFrame, path: str) -> None:
        spec_storage, spec_file = _note(self)
        if not spec_storage.exists(spec_file):
            spec_storage.write_text(
                temp_file := uuid4().hex, json.dumps(asdict(self.buckets))
            )
            spec_storage.move(temp_file, spec_file)
        # Rebalance so each bucket is written by one task as one file, unless a skewed key makes it too large.
        bucket_id = F.pmod(
            F.hash(column(self.buckets.column)), F.lit(self.buckets.count)
        )
        rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
            "rebalance", *self.partition_by, "_bucket"
        )
        # Spark includes the bucket ID in file names only when writing through the catalog.
        staging_table = f"{self.name}_{uuid4().hex}"
        self._declare(staging_table, path, df.schema)
        try:
            writer = rebalanced_df.select(
                *map(column, self.spark.table(staging_table).columns)
            ).write
            writer.options(**self.file_format.write_options).insertInto(staging_table)
        finally:
            catalog.drop_external_table(self.spark, staging_table)


def resolve_bucketed_table(table: Table, buckets: BucketSpec | None = None) -> Table:
    """Return the table with its saved bucket spec, falling back to `buckets`, or unchanged if neither exists.

    The bucket count cannot be inferred from the data files, and a wrong count would make joins drop
    rows. The spec is therefore saved in a sidecar file, which persists independently of the catalog.
    """
    spec_storage, spec_file = _note(table)
    if spec_storage.exists(spec_file):
        buckets = BucketSpec(**json.loads(spec_storage.read_text(spec_file)))
    elif buckets and table.has_files():
        raise ValueError(f"{table.name} was written without buckets")
    table_kwargs = {field.name: getattr(table, field.name) for field in fields(Table)}
    return BucketedTable(**table_kwargs, buckets=buckets) if buckets else table
