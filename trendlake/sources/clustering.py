"""Table clustering for data skipping.

Parquet stores min/max statistics for each column in every row group and page. Sorting the table
globally narrows those ranges for the leading sort columns. For columns whose ranges stay wide,
a Bloom filter lets readers skip the row groups that do not contain a value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.sources.bucketed import BucketedTable
from trendlake.sources.formats import FileFormat
from trendlake.sources.table import WriteCheck, Table

ROW_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class Clustering:
    """The sort columns within each partition (`order`) and the Bloom filter columns (`filters`)."""

    order: Sequence[str]
    filters: Sequence[str] = ()
    row_group_bytes: int = ROW_GROUP_BYTES

    def write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        n_tasks: int | None = None,
        check: WriteCheck | None = None,
    ) -> DataFrame:
        """Write like `Table.write`, range-partitioning the rows across tasks by the sort columns."""
        if isinstance(table, BucketedTable):
            raise ValueError(f"{table.name} is laid out by its buckets")
        sort_columns = [*table.partition_by, *self.order]
        # Salt with the source partition ID so that a hot key is spread across several range partitions.
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            *([n_tasks] if n_tasks else []), *sort_columns, "_origin"
        )
        options = {
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.enabled#{column}": "true"
                for column in self.filters
            },
            **{
                f"parquet.bloom.filter.candidates.number#{column}": "10"
                for column in self.filters
            },
        }
        configured_table = replace(
            table, file_format=FileFormat("parquet", write_options=options)
        )
        sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)
        return configured_table.write(sorted_df, mode, rebalance=False, check=check)
