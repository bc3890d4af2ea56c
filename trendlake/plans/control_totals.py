"""Load landed files with control totals: input, output and rejected record counts for each stage.

Stages tag rejected records instead of dropping them, so every record reaches the write and is counted
there as an observed metric, with no second scan. The counts are exact even if executors are lost,
because Spark counts each task of a job's final stage only once, regardless of retries.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.csv_files import explode_records, split_csv_files
from trendlake.plans.cleansing import cleanse
from trendlake.plans.dimensions import with_category_title
from trendlake.plans.extraction import restore_empty_strings
from trendlake.plans.landing import with_region
from trendlake.schemas import CLEANSED_REGIONS, CLEANSED_TYPES, LANDING_COLUMNS
from trendlake.session import create_literal_df, materialize
from trendlake.sources.bookmarks import unread_input
from trendlake.sources.inputs import (
    is_object_input,
    read_input,
    read_documents_with_input_file,
)
from trendlake.sources.lake import Lake
from trendlake.sources.large_csv import list_csv_files, read_csv_parts
from trendlake.sources.ledger import Ledger, format_load_id, next_load_id
from trendlake.sources.routed import ROUTE_COLUMN, Route, write_routed
from trendlake.sources.table import LOAD_ID, Table

STAGES = ("read", "cleanse", "join")
TOTALS = ("rows_in", "rows_out", "rows_rejected", "views_out")

_LOADED_ROUTE = Route(
    "controlled_warehouse", [*CLEANSED_TYPES, "category_title", "object_key"]
)
_REJECTED_ROUTE = Route(
    "rejected_records", ["object_key", "offset", "record_no", "record", "rejected_at"]
)


def _files_as_parts(files: DataFrame) -> DataFrame:
    """Treat the CSV text of each file as a single part."""
    position_cols = (
        F.lit(0).cast("bigint").alias("offset"),
        F.lit(False).alias("is_continued"),
    )
    return split_csv_files(files.select("object_key", *position_cols, "csv_text"))


def classify_records(
    parts: DataFrame, categories: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Cleanse every record, join its category title and set `rejected_at` to the stage that rejects it, if any."""
    records = restore_empty_strings(
        explode_records(with_region(parts), LANDING_COLUMNS)
    )
    typed_df = cleanse(
        records,
        keep=[
            "object_key",
            "offset",
            "record_no",
            "record",
            "is_whole",
            "is_continued",
        ],
    )
    rejection_stage = (
        F.when(~F.col("is_whole"), "read")
        .when(F.col("region").isNull() | ~F.col("region").isin(*regions), "cleanse")
        .when(F.col("category_title").isNull(), "join")
    )
    return with_category_title(typed_df, categories, "left").withColumn(
        "rejected_at", rejection_stage
    )


def _control_aggregates() -> list[Column]:
    def passes_stages(stages: Sequence[str]) -> Column:
        return F.col("rejected_at").isNull() | ~F.col("rejected_at").isin(list(stages))

    # A long record with an unclosed quote is rejected in fragments; only the first is counted.
    aggregates = []
    is_record_start = ~F.col("is_continued")
    for index, stage in enumerate(STAGES):
        is_accepted = passes_stages(STAGES[: index + 1])
        totals = (
            F.count_if(is_record_start & passes_stages(STAGES[:index])),
            F.count_if(is_accepted),
            F.count_if(is_record_start & (F.col("rejected_at") == stage)),
            F.coalesce(
                F.sum(F.when(is_accepted, F.col("views").cast("decimal(28)"))).cast(
                    "bigint"
                ),
                F.lit(0),
            ),
        )
        aggregates += [
            total.alias(f"{stage}_{name}") for name, total in zip(TOTALS, totals)
        ]
    return aggregates


def _control_table(lake: Lake) -> Table:
    return lake.table("control_totals", [LOAD_ID])


def _next_load_no(lake: Lake) -> int:
    return int(next_load_id(_control_table(lake)))


def _file_ledger(lake: Lake) -> Ledger:
    return Ledger(lake, "controlled_files")


def load_counted(
    files: DataFrame,
    categories: DataFrame,
    lake: Lake,
    regions: Sequence[str] = CLEANSED_REGIONS,
    split_fn: Callable[[DataFrame], DataFrame] = _files_as_parts,
) -> None:
    """Load unprocessed files, split into parts by `split_fn`, and write the load's control totals.

    The totals are written last and act as the commit marker. Rerunning an uncommitted load overwrites it.
    """
    load_no = _next_load_no(lake)
    ledger = _file_ledger(lake)
    observation = Observation()
    load_id = format_load_id(load_no)
    files = ledger.unseen(files, load_id)
    observed_df = classify_records(split_fn(files), categories, regions).observe(
        observation, *_control_aggregates()
    )
    routed_table = lake.table("controlled_loads", [ROUTE_COLUMN, "region", LOAD_ID])
    write_routed(
        observed_df,
        F.col("rejected_at").isNull(),
        _LOADED_ROUTE,
        _REJECTED_ROUTE,
        routed_table,
        load_id,
    )
    ledger.record(files, load_id)
    metrics = observation.get
    totals = [
        {"load_no": load_no, "stage": stage}
        | {name: metrics[f"{stage}_{name}"] for name in TOTALS}
        for stage in STAGES
    ]
    schema = "load_no int, stage string, " + ", ".join(
        f"{name} bigint" for name in TOTALS
    )
    _control_table(lake).add(
        create_literal_df(lake.spark, totals, schema), load_id, rebalance=False
    )


def load_with_control_totals(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    cut_off: str = "2024-02-01 00:00:00",
    regions: Sequence[str] = CLEANSED_REGIONS,
) -> DataFrame:
    """Load landed files into the warehouse, with totals per load and stage that account for every record.

    Load 1 processes the files that landed before `cut_off` and load 2 the rest. A later run adds an
    incremental load if new files have arrived, and opens only those. Returns the totals of all loads.

    Physical files may be compressed and of any size. Files with names that Spark's readers skip are included.
    """
    lake = lake or Lake.scratch(spark)
    categories = read_input(spark, data_dir, "video_categories")
    ledger = _file_ledger(lake)
    if has_physical_files := is_object_input(spark, data_dir, "landing_files"):
        folder = f"{data_dir}/landing_files"
        files = materialize(list_csv_files(spark, folder))
        split_fn = partial(read_csv_parts, folder=folder)
    else:
        files = read_documents_with_input_file(spark, data_dir, "landing_files")
        split_fn = _files_as_parts
    if _next_load_no(lake) == 1:
        initial_files = files.filter(
            F.col("landed_at") < F.lit(cut_off).cast("timestamp_ntz")
        )
        load_counted(initial_files, categories, lake, regions, split_fn)
    load_id = format_load_id(_next_load_no(lake))
    # Keys of physical files come from the listing, so no bookmarks are needed to avoid reopening them.
    with (
        nullcontext(files)
        if has_physical_files
        else unread_input(ledger, data_dir, "landing_files", load_id)
    ) as remaining:
        if (
            load_id == format_load_id(2)
            or not ledger.unseen_keys(remaining, load_id).isEmpty()
        ):
            load_counted(remaining, categories, lake, regions, split_fn)
    return _control_table(lake).read().drop(LOAD_ID)
