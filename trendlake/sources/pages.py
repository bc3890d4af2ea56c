"""Fetch paginated responses from the chart service and parse stored ones."""

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json import json_string
from trendlake.operators.documents import parse_documents
from trendlake.schemas import PAGE_SCHEMA

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Takes a region code and a page token (None for the first page). Returns the HTTP status and the body.
PageFetcher = Callable[[str, str | None], tuple[int, str | None]]


def parse_pages(pages_df: DataFrame, *, as_written: bool = False) -> DataFrame:
    """Parse each response body, replacing it with `is_usable`, `next_token` and `items`.

    A response is usable if its status is 200 and its body is a single JSON object. `items` is an array
    of variants, and is null unless the page is usable and contains that array. Set `as_written` to
    preserve the original formatting of numbers that will be converted to strings.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return (
        parse_documents(pages_df, body, PAGE_SCHEMA, "page", as_written=as_written)
        .withColumns(
            {
                "is_usable": F.col("page").isNotNull(),
                "next_token": json_string(F.col("page.nextPageToken")),
                "items": F.col("page.items"),
            }
        )
        .drop("body", "page")
    )


def explode_page_items(pages_df: DataFrame) -> DataFrame:
    """Explode each usable page's `items` into rows with a zero-based `item_no` and the variant `item`."""
    parsed_df = parse_pages(
        pages_df.where(F.col("http_status") == HTTP_OK), as_written=True
    )
    return parsed_df.select("*", F.posexplode("items").alias("item_no", "item")).drop(
        "items", "is_usable", "next_token"
    )


def fetch_pages(requests_df: DataFrame, fetch_page: PageFetcher) -> DataFrame:
    """Paginate through each request on the executors and return rows for `chart_pages`.

    `requests_df` has `run_id`, `region_code` and `page_token` (null for the first page), so the output
    of `resume_failed_extracts` can be passed directly. Pagination stops at the last page, at a repeated
    token, or at a failed response, which is recorded like any other. Write the result to storage before
    using it: recomputing it calls the service again.
    """

    def paginate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run_id, region_code, token in batch.itertuples(index=False):
                seen_tokens = set()
                while token not in seen_tokens:
                    seen_tokens.add(token)
                    status, body = fetch_page(region_code, token)
                    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                    yield pd.DataFrame(
                        [(run_id, region_code, fetched_at, token, status, body)]
                    )
                    try:
                        token = (
                            json.loads(body)["nextPageToken"]
                            if status == HTTP_OK
                            else None
                        )
                    except (ValueError, TypeError, KeyError):
                        break
                    if not isinstance(token, str):
                        break

    distinct_requests_df = requests_df.select(
        "run_id", "region_code", "page_token"
    ).distinct()
    n_tasks = requests_df.sparkSession.sparkContext.defaultParallelism
    responses_df = distinct_requests_df.repartition(n_tasks).mapInPandas(
        paginate,
        "run_id bigint, region_code string, fetched_at timestamp_ntz, page_token string, "
        "http_status int, body string",
    )
    page_id = F.xxhash64("run_id", "region_code", "page_token", "fetched_at")
    return responses_df.select(page_id.alias("page_id"), "*")
