"""Ad hoc SQL queries over the raw, cleansed and dimension tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.dimensions import get_category_titles, get_region_names
from trendlake.snapshots import with_snapshot_date
from trendlake.sources.inputs import read_input

TABLES = ("video_statistics", "raw_statistics", "video_categories", "chart_regions")

# Default query for `adhoc_sql`: counts each category's rows in the cleansed history and its
# landed rows that have not been cleansed yet.
BACKLOG_BY_CATEGORY = """
    WITH snapshots AS (
        SELECT region, category_id, views, true AS is_cleansed FROM video_statistics
        UNION ALL
        SELECT region, try_cast(category_id AS BIGINT), try_cast(views AS BIGINT), false
        FROM raw_statistics
    ), counted AS (
        SELECT region, category_id,
               count_if(is_cleansed) AS n_cleansed_rows,
               count_if(NOT is_cleansed) AS n_landed_rows,
               max(views) AS peak_views
        FROM snapshots
        WHERE views >= :min_views
        GROUP BY region, category_id
    )
    SELECT region, region_name, category_id, category_title,
           n_cleansed_rows, n_landed_rows, peak_views
    FROM counted
    LEFT JOIN category_titles USING (category_id)
    LEFT JOIN region_names USING (region)
"""

# The (?i) flag ignores case for ASCII letters only. Punctuation in the search word is escaped.
VIDEO_SEARCH = r"""
    WITH matches AS (
        SELECT region, video_id,
               min(snapshot_date) AS first_date,
               max(snapshot_date) AS last_date,
               count(DISTINCT snapshot_date) AS n_days,
               max(views) AS peak_views
        FROM dated_statistics
        WHERE video_id IS NOT NULL
          AND snapshot_date BETWEEN CAST(:first_day AS DATE) AND CAST(:last_day AS DATE)
          AND regexp_like(title, '(?i)' || regexp_replace(:word, r'\p{Punct}', r'\\$0'))
        GROUP BY region, video_id
    )
    SELECT region, region_name, video_id, first_date, last_date, n_days, peak_views
    FROM matches LEFT JOIN region_names USING (region)
"""


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the tables as read-only temp views, along with three helper views for joins.

    `dated_statistics` adds `snapshot_date` to the history, and `category_titles` and
    `region_names` have one row per key.
    """
    # select("*") makes each view read-only: Spark allows inserts into a bare scan, not a projection.
    views = {name: read_input(spark, data_dir, name).select("*") for name in TABLES}
    views["dated_statistics"] = with_snapshot_date(views["video_statistics"])
    views["category_titles"] = get_category_titles(views["video_categories"])
    views["region_names"] = get_region_names(views["chart_regions"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement over the tables. `:name` parameters are bound, never interpolated."""
    if statement is None:
        statement = BACKLOG_BY_CATEGORY
        parameters = {"min_views": 0, **(parameters or {})}
    register_views(spark, data_dir)
    return spark.sql(statement, args=dict(parameters or {}))


def sql_video_search(
    spark: SparkSession,
    data_dir: str,
    word: str = "live",
    first_day: str = "2023-12-15",
    last_day: str = "2024-01-31",
) -> DataFrame:
    """Find videos that trended in a date range with `word` in their title, ignoring ASCII case."""
    parameters = {"word": word, "first_day": first_day, "last_day": last_day}
    return adhoc_sql(spark, data_dir, VIDEO_SEARCH, parameters)
