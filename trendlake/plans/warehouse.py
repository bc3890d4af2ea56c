"""Join cleansed statistics to their dimensions and load the warehouse."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.casts import to_bigint
from trendlake.operators.joins import join_lookup
from trendlake.operators.ranking import deduplicate_by_max
from trendlake.plans.cleansing import cleanse, filter_regions
from trendlake.plans.dimensions import (
    parse_category_items,
    get_latest_titles,
    parse_region_items,
    with_category_title,
    with_region_name,
)
from trendlake.plans.extraction import (
    FOR_TYPING,
    extract,
    filter_pages_by_region,
    extract_item_fields,
)
from trendlake.schemas import CLEANSED_REGIONS, CLEANSED_TYPES, EXTRACTED_REGIONS
from trendlake.session import materialize, run_concurrently
from trendlake.snapshots import with_snapshot_date
from trendlake.sources.bookmarks import unread_input
from trendlake.sources.formats import LANDING_CSV
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import Ledger
from trendlake.sources.table import LOAD_ID, Table


def warehouse_rows(
    statistics: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add snapshot date, category title and region name, dropping rows with no category title."""
    with_titles = with_category_title(
        with_snapshot_date(statistics), categories, "inner"
    )
    return with_region_name(with_titles, regions).select(
        *CLEANSED_TYPES, "snapshot_date", "category_title", "region_name", *keep
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the warehouse table from the cleansed history, so reruns are idempotent."""
    lake = lake or Lake.scratch(spark)
    enriched = warehouse_rows(
        read_input(spark, data_dir, "video_statistics"),
        read_input(spark, data_dir, "video_categories"),
        read_input(spark, data_dir, "chart_regions"),
    )
    stored = lake.table("warehouse", ["region"]).write(
        enriched, "overwrite", rebalance=False
    )
    return stored.select(*enriched.columns)


def with_regional_titles(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category_title`, preferring the region-specific title, and its `match_level`."""
    regional_titles = get_latest_titles(categories, "region", "category_id").select(
        "region", "category_id", F.col("category_title").alias("own_title")
    )
    match_level = (
        F.when(F.col("own_title").isNotNull(), "region")
        .when(F.col("category_title").isNotNull(), "any")
        .otherwise("none")
    )
    joined = join_lookup(statistics, regional_titles, ["region", "category_id"], "left")
    return with_category_title(joined, categories, "left").select(
        *statistics.columns,
        F.coalesce("own_title", "category_title").alias("category_title"),
        match_level.alias("match_level"),
    )


def join_categories_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every snapshot to its region's category title, keeping unmatched rows."""
    statistics = read_input(spark, data_dir, "video_statistics")
    return with_regional_titles(
        statistics.select(
            "region", "trending_date", "video_id", "category_id", "views"
        ),
        read_input(spark, data_dir, "video_categories"),
    )


def _merge_latest(table: Table, updates: DataFrame, key: str, title: str) -> DataFrame:
    """Upsert into a dimension table, keeping the latest title for each key."""

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return deduplicate_by_max(
            existing.unionByName(incoming), [key], ["loaded_at", title]
        )

    return table.merge(
        updates.select(key, title, "loaded_at").dropna(), [key], keep_latest
    )


def cleanse_load(
    pages: DataFrame, lake: Lake, prefix: str, load_id: str, regions: Sequence[str]
) -> DataFrame:
    """Land one load of responses as catalogued CSV, then write and return its cleansed rows."""
    partition_cols = ["region", LOAD_ID]
    is_current_load = F.col(LOAD_ID) == load_id
    landing_table = lake.table(f"{prefix}_landing", partition_cols, LANDING_CSV)
    problems_table = lake.table(f"{prefix}_problems", [LOAD_ID])
    landed = extract(pages, landing_table, problems_table, load_id, rule=FOR_TYPING)
    cleansed = cleanse(filter_regions(landed.filter(is_current_load), regions))
    return (
        lake.table(f"{prefix}_cleansed", partition_cols)
        .add(cleansed, load_id, rebalance=False)
        .filter(is_current_load)
    )


def merge_dimensions(documents: DataFrame, lake: Lake, prefix: str) -> list[DataFrame]:
    """Upsert the category and region dimension tables, and return both."""
    category_table = lake.table(f"{prefix}_categories")
    region_table = lake.table(f"{prefix}_regions")
    return run_concurrently(
        lake.spark,
        lambda: _merge_latest(
            category_table,
            parse_category_items(documents),
            "category_id",
            "category_title",
        ),
        lambda: _merge_latest(
            region_table, parse_region_items(documents), "region", "region_name"
        ),
    )


def flow_ledgers(lake: Lake, prefix: str) -> tuple[Ledger, Ledger]:
    """Return the ledgers that track a flow's processed responses and documents."""
    return Ledger(lake, f"{prefix}_pages", "page_id"), Ledger(
        lake, f"{prefix}_documents"
    )


@contextmanager
def unread_flow_inputs(
    lake: Lake, prefix: str, data_dir: str, load_id: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the responses and documents from unprocessed files, for a flow over the default regions."""
    page_ledger, document_ledger = flow_ledgers(lake, prefix)
    with (
        unread_input(
            page_ledger, data_dir, "chart_pages", load_id, EXTRACTED_REGIONS
        ) as pages,
        unread_input(document_ledger, data_dir, "dimension_docs", load_id) as documents,
    ):
        yield pages, documents


def run_flow(
    pages: DataFrame,
    documents: DataFrame,
    lake: Lake,
    load_id: str,
    extracted_regions: Sequence[str] = EXTRACTED_REGIONS,
    cleansed_regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Process one load of responses and documents through every stage into the warehouse.

    Stages run in order and read the stored output of upstream stages, so an error stops everything
    downstream. Each stage overwrites its own output for `load_id`, so a failed load is safe to rerun.
    Responses and documents already processed by another completed load are skipped.
    """
    page_ledger, document_ledger = flow_ledgers(lake, "flow")
    documents = document_ledger.unseen(documents, load_id)
    new_pages = page_ledger.unseen(
        filter_pages_by_region(pages, extracted_regions), load_id
    )
    cleansed = cleanse_load(new_pages, lake, "flow", load_id, cleansed_regions)
    joined = warehouse_rows(cleansed, *merge_dimensions(documents, lake, "flow"))
    warehouse = lake.table("flow_warehouse", ["region", LOAD_ID]).add(
        joined, load_id, rebalance=False
    )
    run_concurrently(
        lake.spark,
        lambda: page_ledger.record(new_pages, load_id),
        lambda: document_ledger.record(documents, load_id),
    )
    return warehouse


def pages_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    load_id: str = "initial",
) -> DataFrame:
    """Extract, land, catalogue, cleanse, normalize the dimensions, join and load, in one call.

    Loads are incremental: only input files added or changed since previous loads are read.
    """
    lake = lake or Lake.scratch(spark)
    with unread_flow_inputs(lake, "flow", data_dir, load_id) as (pages, documents):
        warehouse = run_flow(pages, documents, lake, load_id)
    snapshot_cols = (
        "region",
        "snapshot_date",
        "video_id",
        "title",
        "category_id",
        "views",
        "likes",
    )
    return warehouse.select(*snapshot_cols, "category_title", "region_name")


def count_item_outcomes(
    pages: DataFrame,
    categories: DataFrame,
    extracted_regions: Sequence[str] = EXTRACTED_REGIONS,
    cleansed_regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Count chart items per region code and outcome: the first drop reason, or 'loaded'.

    `n_likes_zeroed` counts items whose likes are zeroed in extraction because dislikes are missing.
    """
    region_code = F.col("region_code")
    drop_reason = (
        F.when(~region_code.isin(*extracted_regions), "region_not_extracted")
        .when(F.col("video_id").isNull(), "no_id")
        .when(~F.col("has_statistics"), "no_statistics")
        .when(~F.lower(region_code).isin(*cleansed_regions), "region_not_cleansed")
    )
    has_zeroed_likes = F.col("likes").isNotNull() & F.col("dislikes").isNull()
    item_counts = (
        extract_item_fields(pages, FOR_TYPING)
        .filter(F.col("item_no").isNotNull())
        .groupBy(
            region_code,
            drop_reason.alias("dropped"),
            to_bigint(F.col("category_id")).alias("category_id"),
        )
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(has_zeroed_likes).alias("n_likes_zeroed"),
        )
    )
    join_outcome = F.when(
        F.col("category_title").isNull(), "unknown_category"
    ).otherwise("loaded")
    return (
        with_category_title(item_counts, categories, "left")
        .groupBy(region_code, F.coalesce("dropped", join_outcome).alias("outcome"))
        .agg(
            F.sum("n_items").alias("n_items"),
            F.sum("n_likes_zeroed").alias("n_likes_zeroed"),
        )
    )


def trace_item_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many chart items reach the warehouse and how many each stage drops."""
    categories = materialize(
        get_latest_titles(
            parse_category_items(read_documents(spark, data_dir, "dimension_docs")),
            "category_id",
        )
    )
    return count_item_outcomes(
        read_documents(spark, data_dir, "chart_pages"), categories
    )
