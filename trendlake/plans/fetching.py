"""End-to-end chart extraction, from API requests to landed files.

Charts are paginated in parallel on the executors, and every response is persisted with its position in
the chart. Progress is derived only from those responses, so an interrupted job can resume from the last
persisted page. Only finished charts are landed.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.joins import join_lookup
from trendlake.plans.extraction import filter_pages_by_region
from trendlake.plans.paging import PAGINATION_KEY
from trendlake.plans.run_files import land_runs
from trendlake.schemas import EXTRACTED_REGIONS
from trendlake.session import Steps, ship_library
from trendlake.sources.chart_service import (
    RESPONSE_SCHEMA,
    ChartService,
    Cursor,
    Recorded,
    to_response_batches,
)
from trendlake.sources.inputs import read_input, with_input_file
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import next_load_id
from trendlake.sources.table import LOAD_ID, Table

# Maximum number of pages fetched per chart before the responses are persisted.
PAGES_PER_PASS = 1_000

# Limits the cost of a retry: a failed task must refetch the pages of all its charts.
_CHARTS_PER_TASK = 100


def compute_chart_progress(charts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each chart's `outcome`, `resume_token` (if 'waiting'), and usable and failed response counts."""
    is_usable = F.col("is_usable")
    last_page = F.max(F.when(is_usable, F.struct("page_no", "next_token")))
    progress = responses.groupBy(*PAGINATION_KEY).agg(
        F.max("chain_end").alias("outcome"),
        F.when(F.max("chain_end").isNull(), last_page["next_token"]).alias(
            "resume_token"
        ),
        F.count_if(is_usable).alias("n_pages"),
        F.count_if(~is_usable).alias("n_failed"),
    )
    defaults = {"outcome": "waiting", "n_pages": 0, "n_failed": 0}
    return charts.join(progress, list(PAGINATION_KEY), "left").fillna(defaults)


def _build_cursors(progress: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a cursor per waiting chart, with its fetched tokens (for cycle detection) and failed page IDs."""
    waiting = progress.filter(F.col("outcome") == "waiting").select(
        *PAGINATION_KEY, "resume_token"
    )
    is_usable = F.col("is_usable")
    return (
        waiting.join(responses, list(PAGINATION_KEY), "left")
        .groupBy(*PAGINATION_KEY, "resume_token")
        .agg(
            F.collect_list(F.when(is_usable, F.struct("page_token")))[
                "page_token"
            ].alias("fetched"),
            F.collect_list(F.when(~is_usable, F.col("page_id"))).alias("failed"),
        )
        .withColumnRenamed("resume_token", "page_token")
    )


def fetch_charts(
    charts: DataFrame,
    service: ChartService,
    log_table: Table,
    pages_per_pass: int = PAGES_PER_PASS,
) -> DataFrame:
    """Fetch all available pages of each chart and return the persisted progress. `charts` must be distinct.

    Pages already in `log_table` are skipped. A request with no usable response is retried on the next call.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cursors = (Cursor(**row) for batch in batches for row in batch.to_pylist())
        return to_response_batches(
            row for cursor in cursors for row in cursor.follow(service, pages_per_pass)
        )

    ship_library(log_table.spark)
    log_table.stored()
    responses = log_table.read()
    active_charts = charts
    n_cores = log_table.spark.sparkContext.defaultParallelism
    with Steps() as steps:
        while not active_charts.isEmpty():
            cursors = steps.advance(
                _build_cursors(
                    compute_chart_progress(active_charts, responses), responses
                )
            )
            n_tasks, sort_cols = max(n_cores, cursors.count() // _CHARTS_PER_TASK), (
                "region_code",
                "run_id",
            )
            partitioned = cursors.repartitionByRange(
                n_tasks, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            load_id = next_load_id(log_table)
            responses = log_table.add(
                partitioned.mapInArrow(fetch_partition, RESPONSE_SCHEMA),
                load_id,
                rebalance=False,
            )
            fetched = responses.filter((F.col(LOAD_ID) == load_id) & F.col("is_usable"))
            active_charts = (
                fetched.groupBy(*PAGINATION_KEY)
                .count()
                .filter(F.col("count") == pages_per_pass)
                .drop("count")
            )
    return log_table.beside("progress").upsert(
        compute_chart_progress(charts, responses), PAGINATION_KEY
    )


def fetch_and_land(
    charts: DataFrame,
    service: ChartService,
    lake: Lake,
    pages_per_pass: int = PAGES_PER_PASS,
) -> DataFrame:
    """Fetch charts, land one file per finished chart, and return every chart's progress and counts.

    Files are written under `fetched/landing_files`, so the lake's `fetched` folder can be used as the
    data directory of jobs that read landed files.
    """
    log_table = lake.table("fetched_pages", [LOAD_ID], schema=RESPONSE_SCHEMA)
    progress = fetch_charts(charts, service, log_table, pages_per_pass)
    finished = progress.filter(F.col("outcome") != "waiting").select(*PAGINATION_KEY)
    pages = join_lookup(
        with_input_file(log_table.read()), finished, PAGINATION_KEY, "semi"
    )
    landed = land_runs(
        pages, f"{lake.root}/fetched/landing_files", lake.table("fetched_manifest")
    )
    return progress.join(
        landed.select(*PAGINATION_KEY, "n_rows", "n_videos"),
        list(PAGINATION_KEY),
        "left",
    )


def fetch_and_land_charts(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = EXTRACTED_REGIONS,
    service: ChartService | None = None,
) -> DataFrame:
    """Page through each run's charts, resume after rate limits and errors, and land the finished ones.

    Without a `service`, the recorded responses are replayed. A chart that is still waiting is landed by
    a later call, once the service returns its missing page.
    """
    pages = read_input(spark, data_dir, "chart_pages")
    region_codes = F.lit(sorted(set(regions)))
    with Steps() as steps:
        runs = steps.store(pages.select("run_id").distinct())
        charts = runs.withColumn(
            "region_code", F.explode(region_codes.cast("array<string>"))
        )
        service = service or Recorded.of(
            filter_pages_by_region(pages, regions), steps.new_folder(spark)
        )
        return fetch_and_land(charts, service, lake or Lake.scratch(spark))
