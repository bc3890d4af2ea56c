"""Query landed CSV files in place through the catalog, without copying them.

The `landed_records` view parses the files in the region folders into valid records and matches columns
by header name. Filtering on region prunes the scan to that region's files.
"""

from pyspark.sql import DataFrame, SparkSession

from trendlake.functions.csv import build_valid_records_sql
from trendlake.schemas import LANDING_COLUMNS
from trendlake.sources import catalog
from trendlake.sources.lake import Lake
from trendlake.sources.landing_area import register_landing_folder


def register_landing_area(lake: Lake, folder: str) -> str:
    """Register or refresh the landing area in `folder` and return the name of its records view."""
    files_sql = f"SELECT * FROM {register_landing_folder(lake, folder)} WHERE region IS NOT NULL"
    records_sql = build_valid_records_sql(
        files_sql, {name: name for name in LANDING_COLUMNS}, ("region", "object_key")
    )
    columns = {name: f"coalesce({name}, '')" for name in LANDING_COLUMNS}
    columns |= {"region": "region", "source_key": "object_key"}
    return catalog.create_view(
        lake.spark, lake.name("landed_records"), f"({records_sql})", columns
    )


def query_landing_in_place(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Register the raw files under `landing_files` in the catalog and return the view of their records."""
    return spark.table(
        register_landing_area(lake or Lake.scratch(spark), f"{data_dir}/landing_files")
    )
