"""Run the end-to-end pipeline as weekly incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.plans.dimensions import with_category_title
from trendlake.plans.extraction import filter_pages_by_region
from trendlake.plans.warehouse import (
    cleanse_load,
    flow_ledgers,
    merge_dimensions,
    unread_flow_inputs,
    warehouse_rows,
)
from trendlake.schemas import CLEANSED_REGIONS, CLEANSED_TYPES, EXTRACTED_REGIONS
from trendlake.session import run_concurrently
from trendlake.sources.inputs import read_documents_with_input_file
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import Ledger, format_load_id
from trendlake.sources.table import LOAD_ID, Table

_PREFIX = "weekly"


def _warehouse_table(lake: Lake) -> Table:
    return lake.table(f"{_PREFIX}_warehouse", ["region", LOAD_ID])


def _load_ledger(lake: Lake) -> Ledger:
    return Ledger(lake, f"{_PREFIX}_loads", "id")


def run_next_load(
    pages: DataFrame,
    documents: DataFrame,
    lake: Lake,
    extracted_regions: Sequence[str] = EXTRACTED_REGIONS,
    cleansed_regions: Sequence[str] = CLEANSED_REGIONS,
) -> None:
    """Load the unprocessed responses and documents, along with the rows deferred by the previous load.

    A row whose category has no title yet is deferred to a later load. A load is committed only by its
    last step; until then, rerunning it overwrites everything it wrote.
    """
    load_ledger = _load_ledger(lake)
    load_id = load_ledger.next_load_id()
    load_no = int(load_id)
    page_ledger, document_ledger = flow_ledgers(lake, _PREFIX)
    pages = page_ledger.unseen(
        filter_pages_by_region(pages, extracted_regions), load_id
    )
    documents = document_ledger.unseen(documents, load_id)

    rows = cleanse_load(pages, lake, _PREFIX, load_id, cleansed_regions)
    rows = rows.select(*CLEANSED_TYPES, F.lit(load_no).alias("taken_in"))
    categories, regions = merge_dimensions(documents, lake, _PREFIX)
    deferred_table = lake.table(f"{_PREFIX}_waiting", [LOAD_ID], schema=rows.schema)
    if (deferred_rows := deferred_table.stored()) is not None:
        rows = rows.unionByName(
            deferred_rows.filter(F.col(LOAD_ID) == format_load_id(load_no - 1)).drop(
                LOAD_ID
            )
        )
    enriched = warehouse_rows(rows, categories, regions, keep=["taken_in"]).withColumn(
        "loaded_in", F.lit(load_no)
    )
    unmatched = with_category_title(rows, categories, "left").filter(
        F.col("category_title").isNull()
    )
    _warehouse_table(lake).add(enriched, load_id, rebalance=False)
    run_concurrently(
        lake.spark,
        # A row with a null category would be deferred forever, so it stays in the cleansed table only.
        lambda: deferred_table.add(
            unmatched.filter(F.col("category_id").isNotNull()).select(*rows.columns),
            load_id,
        ),
        lambda: page_ledger.record(pages, load_id),
        lambda: document_ledger.record(documents, load_id),
    )
    load_ledger.record(lake.spark.range(load_no, load_no + 1), load_id)


def scheduled_warehouse_loads(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cut_offs: Sequence[str] = ("2024-02-19 00:00:00", "2024-02-26 00:00:00"),
) -> DataFrame:
    """Run one catch-up load per unprocessed cut-off, then load all remaining input.

    The final load fully consumes the input files, so later runs do not read them again.
    """
    lake = lake or Lake.scratch(spark)
    pages, documents = (
        read_documents_with_input_file(spark, data_dir, name)
        for name in ("chart_pages", "dimension_docs")
    )
    n_completed = int(_load_ledger(lake).next_load_id()) - 1
    for cut_off in cut_offs[n_completed:]:
        end_ts = F.lit(cut_off).cast("timestamp_ntz")
        run_next_load(
            pages.filter(F.col("fetched_at") < end_ts),
            documents.filter(F.col("landed_at") < end_ts),
            lake,
        )
    with unread_flow_inputs(
        lake, _PREFIX, data_dir, _load_ledger(lake).next_load_id()
    ) as unread_inputs:
        run_next_load(*unread_inputs, lake)
    snapshot_cols = ("region", "snapshot_date", "video_id", "category_id", "views")
    return (
        _warehouse_table(lake)
        .read()
        .select(*snapshot_cols, "category_title", "taken_in", "loaded_in")
    )
