"""Poll the chart service as a streaming source and log every response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.paging import PAGINATION_KEY, resolve_page_chains
from trendlake.session import Steps
from trendlake.sources.chart_service import RESPONSE_SCHEMA, ChartService, Recorded
from trendlake.sources.chart_stream import stream_responses
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.table import LOAD_ID
from trendlake.streaming.runner import run_until_drained


def poll_charts(
    charts_df: DataFrame,
    service: ChartService,
    lake: Lake,
    every: str | None = None,
    **limits: int,
) -> DataFrame:
    """Schedule charts by `run_id` and `region_code`, fetch all scheduled charts and return the response log.

    Runs start in ID order, so only those after the last scheduled run are added. More can be appended
    to `scheduled_charts` while the stream is running. For `limits`, see `stream_responses`.
    """
    schedule_table = lake.table("scheduled_charts")
    checkpoint = lake.checkpoint("poll_charts")
    log_table = lake.table("polled_pages", [LOAD_ID], schema=RESPONSE_SCHEMA)
    scheduled_df = schedule_table.stored()
    last_run_id = (
        None if scheduled_df is None else scheduled_df.agg(F.max("run_id")).first()[0]
    )
    new_charts_df = (
        charts_df
        if last_run_id is None
        else charts_df.filter(F.col("run_id") > last_run_id)
    )
    schedule_table.write(new_charts_df.select(*PAGINATION_KEY).dropna().distinct())

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # A micro-batch written just before a failure is replayed. Fetching is lazy, so skipping it avoids a refetch.
        log_table.stored()
        if load_id not in log_table.load_ids():
            log_table.add(batch_df, load_id, rebalance=False)

    responses_df = stream_responses(
        lake.spark, service, schedule_table.path, f"{checkpoint}/cursors", **limits
    )
    run_until_drained(responses_df, write_batch, checkpoint, every)
    return log_table.read()


def stream_chart_pages(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    service: ChartService | None = None,
    every: str | None = None,
) -> DataFrame:
    """Fetch every chart through a stream that uses page tokens as offsets, and return the pages reached.

    If no `service` is given, each request replays the latest usable response recorded for it.
    """
    pages_df = read_input(spark, data_dir, "chart_pages")
    with Steps() as steps:
        service = service or Recorded.of(
            pages_df, steps.new_folder(spark), latest_first=True
        )
        return resolve_page_chains(
            poll_charts(pages_df, service, lake or Lake.scratch(spark), every)
        )
