"""Deduplicate, land and upsert the category and region dimensions.

Both are append-only and contain duplicate keys, so joining them directly would fan out fact rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.json import json_bigint, json_string
from trendlake.functions.keys import extract_key_region
from trendlake.operators.joins import join_lookup
from trendlake.operators.ranking import deduplicate_by_max
from trendlake.schemas import DIMENSION_ITEM_SCHEMA
from trendlake.session import run_concurrently
from trendlake.sources.documents import (
    parse_document_items,
    find_invalid_documents,
    parsed_documents,
)
from trendlake.sources.formats import JSON
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import Table

# Landing area folders that hold each dimension's documents.
CATEGORY_FOLDER = "categories/"
REGION_FOLDER = "regions/"

_REGIONAL_CATEGORY_KEY = ("region", "category_id")


def get_latest_titles(categories: DataFrame, *keys: str) -> DataFrame:
    """Return the latest `category_title` and its `loaded_at` per key, breaking ties by greatest title."""
    non_null_df = categories.select(*keys, "category_title", "loaded_at").dropna()
    return deduplicate_by_max(non_null_df, keys, ["loaded_at", "category_title"])


def get_category_titles(categories: DataFrame) -> DataFrame:
    """Return the latest title for each `category_id` across all regions."""
    return get_latest_titles(categories, "category_id").drop("loaded_at")


def get_region_names(regions: DataFrame) -> DataFrame:
    """Return the lexicographically greatest name for each `region`."""
    non_null_df = regions.select("region", "region_name").dropna()
    return non_null_df.groupBy("region").agg(F.max("region_name").alias("region_name"))


def with_category_title(
    statistics: DataFrame, categories: DataFrame, how: str
) -> DataFrame:
    """Add `category_title`; an 'inner' join drops unmatched rows and a 'left' join keeps them."""
    return join_lookup(
        statistics, get_category_titles(categories), ["category_id"], how
    )


def with_region_name(statistics: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region_name`, which is null for unmatched regions."""
    return join_lookup(statistics, get_region_names(regions), ["region"], "left")


def _collect_items(key_col: str, title_col: str) -> Column:
    """Aggregate deduplicated rows into a document's `items` array, sorted by key."""
    entries = F.sort_array(
        F.collect_list(
            F.when(F.col(title_col).isNotNull(), F.struct(key_col, title_col))
        )
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            entry[key_col].cast("string").alias("id"),
            F.struct(entry[title_col].alias("title")).alias("snippet"),
        ),
    ).alias("items")


def category_documents(categories: DataFrame) -> DataFrame:
    """Build one document per region. Its size is bounded by the number of categories, not of loads."""
    regions = categories.select("region").dropna().distinct()
    titles = regions.join(
        get_latest_titles(categories, *_REGIONAL_CATEGORY_KEY), "region", "left"
    )
    return titles.groupBy("region").agg(_collect_items("category_id", "category_title"))


def build_region_document(regions: DataFrame) -> DataFrame:
    """Build a single document containing all region names."""
    return get_region_names(regions).agg(_collect_items("region", "region_name"))


def land_dimension_documents(
    categories: DataFrame, regions: DataFrame, lake: Lake
) -> DataFrame:
    """Write both dimensions as JSON and return their items as read back from the files."""
    category_table = lake.table("category_documents", ["region"], JSON)
    region_table = lake.table("region_documents", file_format=JSON)
    category_docs, region_docs = run_concurrently(
        lake.spark,
        lambda: category_table.write(category_documents(categories), "overwrite"),
        lambda: region_table.write(build_region_document(regions), "overwrite"),
    )
    documents = category_docs.select(F.lit("category"), "region", "items").union(
        region_docs.select(F.lit("region"), F.lit(""), "items")
    )
    return (
        documents.toDF("dimension", "doc_region", "items")
        .select(
            "dimension", "doc_region", F.posexplode("items").alias("item_no", "item")
        )
        .select("dimension", "doc_region", "item_no", "item.id", "item.snippet.title")
    )


def prepare_dimension_documents(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Prepare the category and region dimensions as JSON documents and land them."""
    return land_dimension_documents(
        read_input(spark, data_dir, "video_categories"),
        read_input(spark, data_dir, "chart_regions"),
        lake or Lake.scratch(spark),
    )


def _parse_dimension_items(documents: DataFrame, folder: str) -> DataFrame:
    """Parse the documents in `folder` into items with a variant `id` and a string `title`."""
    items = parse_document_items(
        documents.filter(F.col("object_key").startswith(folder))
    )
    item = F.col("item").try_cast(DIMENSION_ITEM_SCHEMA)
    return items.select(
        "object_key",
        "item_no",
        F.col("landed_at").alias("loaded_at"),
        item["id"].alias("id"),
        json_string(item["snippet"]["title"]).alias("title"),
    )


def parse_category_items(documents: DataFrame) -> DataFrame:
    """Parse category documents into the `video_categories` schema, plus lineage columns."""
    return _parse_dimension_items(documents, CATEGORY_FOLDER).select(
        "object_key",
        "item_no",
        extract_key_region(F.col("object_key"), CATEGORY_FOLDER).alias("region"),
        json_bigint(F.col("id")).alias("category_id"),
        F.col("title").alias("category_title"),
        "loaded_at",
    )


def parse_region_items(documents: DataFrame) -> DataFrame:
    """Parse region documents into rows of `region`, `region_name` and `loaded_at`."""
    return _parse_dimension_items(documents, REGION_FOLDER).select(
        json_string(F.col("id")).alias("region"),
        F.col("title").alias("region_name"),
        "loaded_at",
    )


def _merge_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    def pack_values(df: DataFrame, name: str) -> DataFrame:
        entry = F.struct("as_of", "category_title", "merge_action")
        return df.select(*_REGIONAL_CATEGORY_KEY, entry.alias(name))

    joined_df = pack_values(stored, "old").join(
        pack_values(incoming, "new"), list(_REGIONAL_CATEGORY_KEY), "full"
    )
    latest = F.greatest("old", "new")
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(latest["category_title"] != F.col("old.category_title"), "updated")
        .otherwise(F.col("old.merge_action"))
    )
    return joined_df.select(
        *_REGIONAL_CATEGORY_KEY,
        latest["category_title"].alias("category_title"),
        latest["as_of"].alias("as_of"),
        action.alias("merge_action"),
    )


def _get_current_titles(categories: DataFrame, action: str) -> DataFrame:
    titles = get_latest_titles(categories, *_REGIONAL_CATEGORY_KEY).withColumnRenamed(
        "loaded_at", "as_of"
    )
    return titles.withColumn("merge_action", F.lit(action))


def merge_category_documents(
    documents: DataFrame, target: Table, error_table: Table
) -> DataFrame:
    """Upsert category documents into `target`, which holds one title per region and category.

    `merge_action` records the action that set a row's current title, so the merge is idempotent.
    """
    documents = documents.filter(
        extract_key_region(F.col("object_key"), CATEGORY_FOLDER).isNotNull()
    )
    items = parse_category_items(documents)
    skipped_df = items.filter(
        F.col("category_id").isNull() | F.col("category_title").isNull()
    )
    errors_df = find_invalid_documents(parsed_documents(documents)).unionByName(
        skipped_df.select(
            "object_key", F.lit("skipped_item").alias("problem"), "item_no"
        ),
        allowMissingColumns=True,
    )
    incoming = _get_current_titles(items, "inserted")
    merged_df, _ = run_concurrently(
        target.spark,
        lambda: target.merge(incoming, _REGIONAL_CATEGORY_KEY, _merge_titles),
        lambda: error_table.write(errors_df, "overwrite", rebalance=True),
    )
    return merged_df


def upsert_category_dimension(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert landed category documents into the category table, seeding it from earlier loads on first run."""
    lake = lake or Lake.scratch(spark)
    target = lake.table("current_categories")
    if target.stored() is None:
        seed_df = _get_current_titles(
            read_input(spark, data_dir, "video_categories"), "kept"
        )
        target.write(seed_df, "overwrite")
    documents = read_documents(spark, data_dir, "dimension_docs")
    return merge_category_documents(documents, target, lake.table("category_problems"))
