"""Extract cleaned rows from recorded chart responses and land them as CSV files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.casts import to_bigint
from trendlake.functions.columns import with_pushdown_barrier
from trendlake.functions.dates import format_trending_date
from trendlake.functions.json import (
    is_json_value,
    json_type_name,
    json_member,
    json_scalar,
    json_text,
)
from trendlake.functions.keys import build_landing_key
from trendlake.functions.text import (
    clean_text,
    format_boolean,
    join_tags,
    format_quoted_line,
)
from trendlake.schemas import (
    CHART_ITEM_SCHEMA,
    EXTRACTED_REGIONS,
    LANDING_COLUMNS,
    LANDING_TYPES,
)
from trendlake.session import run_concurrently
from trendlake.sources.formats import LANDING_CSV, TEXT_LINES
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake
from trendlake.sources.pages import HTTP_OK, parse_pages
from trendlake.sources.table import Table

# Source path of each landing column within a chart item. Tags are an array and are read separately.
ITEM_FIELDS = {
    "title": "snippet.title",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "publish_time": "snippet.publishedAt",
    "thumbnail_link": "snippet.thumbnails.default.url",
    "description": "snippet.description",
    "views": "statistics.viewCount",
    "likes": "statistics.likeCount",
    "dislikes": "statistics.dislikeCount",
    "comment_count": "statistics.commentCount",
}

# Columns that identify a row's source response and item.
LINEAGE_COLUMNS = ("page_id", "item_no")
_RESPONSE_COLUMNS = ("run_id", "region_code", "fetched_at", "http_status")


class ItemParsingRule(NamedTuple):
    """Options for parsing values of an unexpected type.

    `by_key`: treat an id, statistics or count as present if its key exists, even with the wrong type.
    `integers_only`: land non-integer numbers as empty strings, so cleaning cannot turn them into integers.
    `boolean_ids`: accept booleans as ids, in addition to strings and numbers.
    """

    by_key: bool = False
    integers_only: bool = False
    boolean_ids: bool = True


BY_SHAPE = ItemParsingRule()
BY_KEY = ItemParsingRule(by_key=True)
FOR_TYPING = ItemParsingRule(by_key=True, integers_only=True)


def _field_text(value: Column) -> Column:
    """Convert a field to a string: '' for a JSON null, and null if it is missing or not a scalar."""
    return F.when(F.is_variant_null(value), "").otherwise(json_scalar(value))


def _extract_field(name: str, rule: ItemParsingRule) -> Column:
    value = F.col(f"video.{ITEM_FIELDS[name]}")
    is_numeric = LANDING_TYPES[name] == "bigint"
    text = _field_text(value)
    if is_numeric and rule.integers_only:
        text = F.when(to_bigint(text).isNotNull(), text)
    return (
        F.when(value.isNotNull(), F.coalesce(text, F.lit("")))
        if is_numeric and rule.by_key
        else text
    )


def _extract_video_id(value: Column, rule: ItemParsingRule) -> Column:
    text = json_text(value) if rule.by_key else json_scalar(value)
    return (
        text if rule.boolean_ids else F.when(json_type_name(value) != "boolean", text)
    )


def has_id(item: Column) -> Column:
    """Check whether a chart item has a video id."""
    return is_json_value(json_member(item, ["id"]))


def has_statistics(item: Column) -> Column:
    """Check whether a chart item has statistics of any type; the API omits them for removed videos."""
    return is_json_value(json_member(item, ["statistics"]))


def filter_pages_by_region(pages: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Filter responses by exact region code match."""
    return pages.filter(F.col("region_code").isin(*regions))


def _landing_column_exprs() -> list[Column]:
    """Build the 16 landing column expressions from an item's fields, where missing fields are null.

    If either the like or the dislike count is missing, both are set to 0 and ratings are marked disabled.
    """
    has_ratings = F.col("likes").isNotNull() & F.col("dislikes").isNotNull()
    derived = {
        "views": F.coalesce("views", F.lit("0")),
        "likes": F.when(has_ratings, F.col("likes")).otherwise("0"),
        "dislikes": F.when(has_ratings, F.col("dislikes")).otherwise("0"),
        "comment_count": F.coalesce("comment_count", F.lit("0")),
        "comments_disabled": format_boolean(F.col("comment_count").isNull()),
        "ratings_disabled": format_boolean(~has_ratings),
        "video_error_or_removed": F.lit(""),
    }
    exprs = {name: derived.get(name, F.col(name)) for name in LANDING_COLUMNS}
    return [
        clean_text(F.coalesce(expr, F.lit(""))).alias(name)
        for name, expr in exprs.items()
    ]


def extract_item_fields(
    pages: DataFrame, rule: ItemParsingRule = BY_SHAPE
) -> DataFrame:
    """Return one row per chart item with its fields as strings, and one row per response without items."""
    items = (
        parse_pages(pages, as_written=True)
        .select("*", F.posexplode_outer("items").alias("item_no", "item"))
        .select(
            "*",
            with_pushdown_barrier(F.col("item").try_cast(CHART_ITEM_SCHEMA)).alias(
                "video"
            ),
        )
    )
    has_stats = (
        has_statistics(F.col("item"))
        if rule.by_key
        else F.col("video.statistics").isNotNull()
    )
    return items.select(
        *LINEAGE_COLUMNS,
        *_RESPONSE_COLUMNS,
        "is_usable",
        has_stats.alias("has_statistics"),
        _extract_video_id(F.col("video.id"), rule).alias("video_id"),
        *(_extract_field(name, rule).alias(name) for name in ITEM_FIELDS),
        join_tags(F.transform("video.snippet.tags", _field_text)).alias("tags"),
    )


def build_landing_rows(
    pages: DataFrame, rule: ItemParsingRule = BY_SHAPE, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row of non-null strings per chart item that has an id and statistics.

    The output has the lineage columns, the 16 landing columns, `region` and the response columns in `keep`.
    """
    return (
        extract_item_fields(pages, rule)
        .filter(F.col("video_id").isNotNull() & F.col("has_statistics"))
        .withColumn("trending_date", format_trending_date(F.col("fetched_at")))
        .select(
            *LINEAGE_COLUMNS,
            *_landing_column_exprs(),
            F.lower("region_code").alias("region"),
            *keep,
        )
    )


def _problems(pages: DataFrame, rule: ItemParsingRule) -> DataFrame:
    """Find unusable responses and items in a lightweight pass that inspects only each item's id."""
    items = parse_pages(pages).select(
        "*", F.posexplode_outer("items").alias("item_no", "item")
    )
    is_id_missing = _extract_video_id(json_member(F.col("item"), ["id"]), rule).isNull()
    error_type = (
        F.when(F.col("http_status") != HTTP_OK, "failed_response")
        .when(~F.col("is_usable"), "unreadable_body")
        .when(F.col("item_no").isNotNull() & is_id_missing, "item_without_id")
    )
    classified_df = items.select(
        *LINEAGE_COLUMNS, *_RESPONSE_COLUMNS, error_type.alias("problem")
    )
    return classified_df.filter(F.col("problem").isNotNull())


def extract(
    pages: DataFrame,
    landing_table: Table,
    error_table: Table,
    load_id: str | None = None,
    *,
    with_lineage: bool = False,
    rule: ItemParsingRule = BY_SHAPE,
) -> DataFrame:
    """Write the rows extracted from `pages` to the landing table and return its contents.

    Unusable responses and items are written to `error_table` as 'failed_response', 'unreadable_body' or
    'item_without_id'.
    """
    rows = build_landing_rows(pages, rule)
    landed_df, _ = run_concurrently(
        landing_table.spark,
        lambda: landing_table.add(
            rows if with_lineage else rows.drop(*LINEAGE_COLUMNS), load_id
        ),
        lambda: error_table.add(_problems(pages, rule), load_id, rebalance=True),
    )
    return restore_empty_strings(landed_df)


def restore_empty_strings(landed_df: DataFrame) -> DataFrame:
    """Restore empty strings in landed rows, which Spark's CSV reader converts to null."""
    return landed_df.fillna("", list(LANDING_COLUMNS))


def extract_chart_pages(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = EXTRACTED_REGIONS,
) -> DataFrame:
    """Land the responses for the given regions as CSV files, partitioned by region.

    Files from earlier runs are preserved. Returns the rows as read back from the files.
    """
    lake = lake or Lake.scratch(spark)
    return extract(
        filter_pages_by_region(read_documents(spark, data_dir, "chart_pages"), regions),
        lake.table("extracted_statistics", ["region"], LANDING_CSV),
        lake.table("extraction_problems"),
    )


def build_landing_keys(pages: DataFrame) -> DataFrame:
    """Return the run time, landing object key and row count for each run and region."""
    items = parse_pages(pages).select("*", F.explode_outer("items").alias("item"))
    is_landed = has_id(F.col("item")) & has_statistics(F.col("item"))
    runs = items.groupBy("run_id", "region_code").agg(
        F.max("fetched_at").alias("run_at"), F.count_if(is_landed).alias("n_rows")
    )
    object_key = build_landing_key(F.col("region_code"), F.col("run_at"))
    return runs.select(
        "run_id", "region_code", "run_at", object_key.alias("object_key"), "n_rows"
    )


def landing_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run and region to the object key of its landing file."""
    return build_landing_keys(read_documents(spark, data_dir, "chart_pages"))


def quoted_lines(statistics: DataFrame) -> DataFrame:
    """Convert each cleansed row to its `region` and a fully quoted, comma-separated `csv_line`."""
    string_cols = [
        (
            format_boolean(F.col(name))
            if data_type == "boolean"
            else F.col(name).cast("string")
        )
        for name, data_type in LANDING_TYPES.items()
    ]
    return statistics.select(
        "region", format_quoted_line(string_cols).alias("csv_line")
    )


def export_quoted_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Export the statistics as text files partitioned by region, for tools that expect every value quoted."""
    lake = lake or Lake.scratch(spark)
    lines = quoted_lines(read_input(spark, data_dir, "video_statistics"))
    export_table = lake.table("quoted_lines", ["region"], TEXT_LINES)
    return export_table.write(lines, "overwrite", rebalance=False).select(
        "region", "csv_line"
    )
