"""Preserve all chart item fields and JSON types, including those that extraction drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.functions.json import (
    is_json_object,
    json_type_name,
    json_member,
    json_members,
    json_text,
)
from trendlake.operators.choice import (
    infer_json_kinds,
    resolve_json_choices,
    value_of_kind,
)
from trendlake.operators.flatten import (
    find_collision_candidates,
    discover_leaves,
    flatten,
    leaf_column,
    check_name_collisions,
    too_wide_records,
    overflow_leaves,
)
from trendlake.operators.naming import OVERFLOW, columns_by_source
from trendlake.plans.extraction import LINEAGE_COLUMNS
from trendlake.sources.inputs import read_documents
from trendlake.sources.lake import Lake
from trendlake.sources.pages import explode_page_items
from trendlake.sources.table import Table

# Fields of the wide table that `flatten_chart_items` returns.
SHOWN_PATHS = (
    "id",
    "snippet.channelId",
    "snippet.title",
    "snippet.thumbnails.high.url",
    "snippet.thumbnails.default.width",
    "snippet.live.window.minutes",
    "statistics.likeCount",
)


def write_wide_items(pages: DataFrame, target: Table, error_table: Table) -> DataFrame:
    """Write all chart items with one lowercase column per leaf field found in any item.

    Values of leaf fields beyond the table's column limit are written as rows of `<target>_overflow`,
    and the affected items are reported in `error_table`.
    """
    items = (
        explode_page_items(pages)
        .select(*LINEAGE_COLUMNS, "item")
        .filter(is_json_object(F.col("item")))
    )
    layout = discover_leaves(items, "item", [*SHOWN_PATHS, "snippet.tags"])
    check_name_collisions(find_collision_candidates(items, "item", layout))
    overflow_table = target.beside(OVERFLOW)
    if not layout.is_complete or overflow_table.has_files():
        overflow_df = overflow_table.write(
            overflow_leaves(items, "item", layout, LINEAGE_COLUMNS), "overwrite"
        )
        error_table.write(too_wide_records(overflow_df, LINEAGE_COLUMNS), "overwrite")
    return target.write(flatten(items, "item", layout, lower_case=True), "overwrite")


def flatten_chart_items(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the chart items of all regions to a wide, uncleaned table and return its main fields."""
    lake = lake or Lake.scratch(spark)
    pages = read_documents(spark, data_dir, "chart_pages")
    wide_df = write_wide_items(
        pages, lake.table("chart_items"), lake.table("chart_items_problems")
    )
    return wide_df.select(
        *LINEAGE_COLUMNS,
        *(
            leaf_column(wide_df, path).alias(path.replace(".", "_").lower())
            for path in SHOWN_PATHS
        ),
        F.array_size(leaf_column(wide_df, "snippet.tags", is_array=True)).alias(
            "n_tags"
        ),
    )


def _unmapped_members(items: DataFrame, mapped_keys: list[str]) -> DataFrame:
    members = items.select(
        *LINEAGE_COLUMNS, F.explode(json_members(F.col("statistics")))
    )
    value = F.col("value")
    member_cols = (
        F.array("key").alias("path"),
        json_type_name(value).alias("kind"),
        json_text(value).alias("value"),
    )
    return members.filter(~F.col("key").isin(mapped_keys)).select(
        *LINEAGE_COLUMNS, *member_cols
    )


def resolve_choice_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the item statistics with one field per JSON type and return the view count fields.

    Explicit nulls are listed in `null_fields` to distinguish them from missing keys. Values of keys
    beyond the table's column limit are written as rows of `item_statistics_overflow`.
    """
    lake = lake or Lake.scratch(spark)
    statistics = json_member(F.col("item"), ["statistics"])
    items = (
        explode_page_items(read_documents(spark, data_dir, "chart_pages"))
        .select(*LINEAGE_COLUMNS, statistics.alias("statistics"))
        .filter(is_json_object(F.col("statistics")))
    )
    kinds, is_complete = infer_json_kinds(items, "statistics", ["viewCount"])
    null_members = F.map_filter(
        json_members(F.col("statistics")), lambda _, v: F.is_variant_null(v)
    )
    resolved_df = resolve_json_choices(
        items.withColumn("null_fields", F.map_keys(null_members)),
        "statistics",
        kinds,
        is_complete,
    )
    written_df = lake.table("item_statistics").write(resolved_df, "overwrite")
    overflow_table = lake.table(f"item_statistics_{OVERFLOW}")
    if not is_complete or overflow_table.has_files():
        overflow_df = overflow_table.write(
            _unmapped_members(items, list(kinds)), "overwrite"
        )
        lake.table("item_statistics_problems").write(
            too_wide_records(overflow_df, LINEAGE_COLUMNS), "overwrite"
        )

    view_kinds = kinds.get("viewCount", [])
    views = column(columns_by_source(written_df.schema).get("viewCount", "viewCount"))
    views_by_kind = {
        kind: value_of_kind(views, view_kinds, kind)
        for kind in ("long", "double", "string")
    }
    view_type = F.when(F.array_contains("null_fields", "viewCount"), "null")
    for kind in view_kinds:
        is_kind = value_of_kind(views, view_kinds, kind).isNotNull()
        view_type = view_type.when(is_kind, kind if kind in views_by_kind else "other")
    return written_df.select(
        *LINEAGE_COLUMNS,
        view_type.otherwise("absent").alias("view_count_type"),
        *(value.alias(f"view_count_{kind}") for kind, value in views_by_kind.items()),
    )
