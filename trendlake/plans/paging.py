"""Reconstruct chart pagination from recorded responses and find the pages that are still missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.json import json_member, json_scalar
from trendlake.functions.text import clean_text, trim_whitespace
from trendlake.operators.chains import MAX_COLLECTED_LINKS, follow_chains
from trendlake.operators.ranking import deduplicate_by_max
from trendlake.plans.extraction import has_statistics
from trendlake.schemas import EXTRACTED_REGIONS
from trendlake.sources.inputs import read_documents, read_input, read_lines
from trendlake.sources.lake import Lake
from trendlake.sources.pages import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    explode_page_items,
    parse_pages,
)

PAGINATION_KEY = ("run_id", "region_code")


def resolve_page_chains(
    pages: DataFrame, max_collected_links: int = MAX_COLLECTED_LINKS
) -> DataFrame:
    """Return the pages reachable by following tokens from the first page of each run and region.

    Pages fetched more than once are deduplicated to the latest usable response.
    """
    usable_pages = parse_pages(pages.filter(F.col("http_status") == HTTP_OK)).filter(
        "is_usable"
    )
    responses = usable_pages.select(
        *PAGINATION_KEY,
        F.col("page_token").alias("token"),
        "fetched_at",
        "page_id",
        "next_token",
        F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("size"),
    )
    links = deduplicate_by_max(
        responses, [*PAGINATION_KEY, "token"], ["fetched_at", "page_id"]
    )
    return follow_chains(
        links.drop("fetched_at"), PAGINATION_KEY, max_collected_links
    ).select(
        *PAGINATION_KEY,
        F.col("step").alias("page_no"),
        "page_id",
        F.col("size").alias("n_items"),
        F.col("size_before").alias("items_before"),
        F.col("ending").alias("chain_end"),
    )


def follow_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each chart's page tokens and report whether the chain ended as 'complete', 'broken' or 'loop'."""
    return resolve_page_chains(read_documents(spark, data_dir, "chart_pages"))


def compute_chart_positions(pages: DataFrame) -> DataFrame:
    """Return each video's 1-based `position` across the chart's pages, per run and region.

    Items without an ID are dropped but still occupy a position, so later videos do not shift.
    """
    videos = explode_page_items(pages).select(
        "page_id",
        "item_no",
        clean_text(json_scalar(json_member(F.col("item"), ["id"]))).alias("video_id"),
    )
    position = F.col("items_before") + F.col("item_no") + 1
    return (
        resolve_page_chains(pages)
        .join(videos.dropna(), "page_id")
        .select(*PAGINATION_KEY, position.alias("position"), "video_id", "page_id")
    )


def chart_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each video's chart position from the page order, since landed rows do not store it."""
    return compute_chart_positions(read_documents(spark, data_dir, "chart_pages"))


def summarize_listed_regions(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the trimmed region code and its run, page and item counts for each line of a region list."""
    listed_regions = lines.select(
        "line_no", trim_whitespace(F.col("line_text")).alias("region_code")
    )
    responses = parse_pages(pages.join(listed_regions, "region_code", "semi"))
    n_items = F.array_size(F.filter("items", has_statistics))
    region_counts = (
        responses.groupBy("region_code", "run_id")
        .agg(F.count_if("is_usable").alias("n_pages"), F.sum(n_items).alias("n_items"))
        .groupBy("region_code")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_items").alias("n_items"),
        )
    )
    count_cols = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_runs", "n_pages", "n_items")
    )
    return listed_regions.join(region_counts, "region_code", "left").select(
        "line_no", "region_code", *count_cols
    )


def scan_listed_regions(
    spark: SparkSession, data_dir: str, region_list: str | None = None
) -> DataFrame:
    """Count the recorded runs, pages and items for every line of the region list.

    `region_list` is a text file with one code per line; by default the lines come from the
    `region_list_lines` table.
    """
    if region_list is None:
        lines = read_input(spark, data_dir, "region_list_lines")
    else:
        lines = read_lines(spark, region_list)
    return summarize_listed_regions(
        lines, read_documents(spark, data_dir, "chart_pages")
    )


def find_missing_requests(
    pages: DataFrame, regions: Sequence[str] = EXTRACTED_REGIONS
) -> DataFrame:
    """Return each run's expected requests that have no usable response, with the reason.

    A run is expected to fetch the first page of each region in `regions` and of any other region
    it requested, plus every page referenced by the next-page token of a usable response.
    """
    null_token = F.lit(None).cast("string")

    def build_request_ref(
        region_code: Column, token: Column, is_attempt: bool = False
    ) -> Column:
        return F.struct(
            region_code.alias("code"),
            token.alias("token"),
            F.lit(is_attempt).alias("attempt"),
        )

    # Explode each response into its attempted and expected requests so a single aggregation can match them.
    region_code = F.col("region_code")
    request_refs = F.array(
        build_request_ref(region_code, F.col("page_token"), is_attempt=True),
        build_request_ref(region_code, F.col("next_token")),
        build_request_ref(region_code, null_token),
        *(build_request_ref(F.lit(region), null_token) for region in regions),
    )
    is_attempt = F.col("attempt")
    latest_attempt = F.max(
        F.when(is_attempt, F.struct("fetched_at", "page_id", "http_status"))
    )
    requests = (
        parse_pages(pages)
        .select("*", F.inline(request_refs))
        .groupBy(
            "run_id",
            F.col("code").alias("region_code"),
            F.col("token").alias("page_token"),
        )
        .agg(
            F.bool_or(~is_attempt).alias("is_wanted"),
            F.bool_or(is_attempt & F.col("is_usable")).alias("is_done"),
            F.count_if(is_attempt).alias("n_attempts"),
            latest_attempt["http_status"].alias("last_status"),
        )
    )
    reason = (
        F.when(F.col("n_attempts") == 0, "not_recorded")
        .when(F.col("last_status") == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(F.col("last_status") == HTTP_OK, "unreadable")
        .otherwise("failed")
    )
    return requests.filter(F.col("is_wanted") & ~F.col("is_done")).select(
        *PAGINATION_KEY,
        "page_token",
        "n_attempts",
        "last_status",
        reason.alias("reason"),
    )


def resume_failed_extracts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = EXTRACTED_REGIONS,
) -> DataFrame:
    """Write the requests for failed or missing pages to a table so that `fetch_pages` can retry them."""
    lake = lake or Lake.scratch(spark)
    missing_requests = find_missing_requests(
        read_documents(spark, data_dir, "chart_pages"), regions
    )
    return lake.table("owed_requests").write(missing_requests, "overwrite")
