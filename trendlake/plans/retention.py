"""List superseded data in a lake. Deletion is left to the storage's lifecycle rules."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.session import create_literal_df
from trendlake.sources.lake import Lake
from trendlake.sources.storage import Storage
from trendlake.sources.swap import SWAPS_FOLDER


def list_superseded(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write a table of the folders that hold superseded files and can be expired, with their sizes in bytes."""
    storage = Storage(spark, f"{lake.root}/{SWAPS_FOLDER}")
    completed_swaps = (
        swap for swap in storage.entries(depth=2) if storage.exists(f"{swap}/done.json")
    )
    root = storage.qualified_root()
    rows = [
        {
            "table_name": swap.partition("/")[0],
            "folder": f"{root}/{swap}",
            "n_bytes": storage.size(f"{swap}/old"),
        }
        for swap in completed_swaps
    ]
    superseded = create_literal_df(
        spark, rows, "table_name string, folder string, n_bytes bigint"
    )
    return lake.table("superseded_folders").write(superseded, "overwrite")
