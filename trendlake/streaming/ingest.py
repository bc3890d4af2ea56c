"""Streaming extraction, cleansing and normalization with exactly-once semantics across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.plans.cleansing import cleanse, filter_regions
from trendlake.plans.extraction import (
    BY_KEY,
    LINEAGE_COLUMNS,
    extract,
    filter_pages_by_region,
    restore_empty_strings,
)
from trendlake.plans.normalizing import normalize, select_preview_fields
from trendlake.schemas import (
    CLEANSED_REGIONS,
    EXTRACTED_REGIONS,
    LANDING_BUCKET,
    LANDING_COLUMNS,
    to_ddl,
)
from trendlake.session import Steps, ensure_parallelism, run_concurrently
from trendlake.sources.documents import parse_notification_records
from trendlake.sources.formats import LANDING_CSV
from trendlake.sources.inputs import read_objects_by_key, stream_input
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import format_load_id
from trendlake.sources.table import LOAD_ID
from trendlake.streaming.runner import run_batches, run_deduplicated_batches


def stream_extract_pages(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = EXTRACTED_REGIONS,
    every: str | None = None,
) -> DataFrame:
    """Extract chart responses into the landing table as they arrive, with page and item lineage."""
    lake = lake or Lake.scratch(spark)
    lineage_types = {"page_id": "bigint", "item_no": "int"}
    schema = StructType.fromDDL(
        to_ddl(lineage_types | dict.fromkeys(LANDING_COLUMNS, "string"))
    )
    landing_table = lake.table(
        "streamed_landing", ["region", LOAD_ID], LANDING_CSV, schema
    )
    errors_table = lake.table("streamed_extraction_problems", [LOAD_ID])
    pages_df = filter_pages_by_region(
        stream_input(spark, data_dir, "chart_pages"), regions
    )

    def extract_batch(batch_df: DataFrame, load_id: str) -> None:
        extract(
            ensure_parallelism(batch_df),
            landing_table,
            errors_table,
            load_id,
            with_lineage=True,
            rule=BY_KEY,
        )

    run_batches(pages_df, extract_batch, lake.checkpoint("extract_pages"), every)
    landing_df = restore_empty_strings(landing_table.read())
    output_cols = (
        "trending_date",
        "video_id",
        "title",
        "tags",
        "views",
        "likes",
        "ratings_disabled",
    )
    return landing_df.select(*LINEAGE_COLUMNS, "region", *output_cols)


def cleanse_incremental(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
    every: str | None = None,
) -> DataFrame:
    """Cleanse the raw files that previous runs have not processed, and return all cleansed rows.

    Each micro-batch is written as one load. Offsets are committed only after the write, and a load
    replayed after a failure replaces its previous attempt.
    """
    lake = lake or Lake.scratch(spark)
    raw_df = filter_regions(stream_input(spark, data_dir, "raw_statistics"), regions)
    cleansed_df = cleanse(raw_df, keep=["source_key"])
    table = lake.table(
        "incrementally_cleansed", ["region", LOAD_ID], schema=cleansed_df.schema
    )
    run_batches(cleansed_df, table.add, lake.checkpoint("cleanse"), every)
    return table.read().select(*cleansed_df.columns)


def _parse_notification_events(events_df: DataFrame) -> DataFrame:
    """Return landing bucket notifications and invalid records, with `subject` as the deduplication key."""
    is_invalid = F.col("status") != "ok"
    records_df = parse_notification_records(events_df).filter(
        is_invalid | (F.col("bucket_name") == LANDING_BUCKET)
    )
    invalid_subject = F.concat_ws(
        " ", F.lit("message"), "message_id", "record_no", "status"
    )
    object_subject = F.concat(F.lit("object "), "object_key")
    return records_df.withColumn(
        "subject", F.when(is_invalid, invalid_subject).otherwise(object_subject)
    )


def normalize_on_arrival(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    every: str | None = None,
) -> DataFrame:
    """Normalize each JSON document into table rows when its first notification arrives.

    Object keys are kept in streaming state, so redeliveries are deduplicated no matter how late they are.
    Documents that are not found are recorded in `awaited_documents` and retried in each subsequent
    micro-batch.
    """
    lake = lake or Lake.scratch(spark)
    lineage_schema = StructType.fromDDL(
        "object_key string, landed_at timestamp_ntz, item_no int"
    )
    items_table = lake.table("announced_items", [LOAD_ID], schema=lineage_schema)
    document_errors_table = lake.table("announced_document_problems", [LOAD_ID])
    message_errors_table = lake.table("message_problems", [LOAD_ID])
    pending_table = lake.table("awaited_documents", [LOAD_ID])

    def normalize_documents(keys_df: DataFrame, load_id: str) -> None:
        if (pending_df := pending_table.stored()) is not None:
            keys_df = keys_df.union(
                pending_df.filter(
                    F.col(LOAD_ID) == format_load_id(int(load_id) - 1)
                ).drop(LOAD_ID)
            )
        if not keys_df.isEmpty():
            documents_df = read_objects_by_key(
                spark, data_dir, "dimension_docs", keys_df
            )
            processed_df = normalize(
                documents_df, items_table, document_errors_table, load_id=load_id
            ).documents
            pending_table.add(keys_df.join(processed_df, "object_key", "anti"), load_id)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with Steps() as steps:
            records_df = steps.store(batch_df, read_by=spark)
            is_invalid = F.col("status") != "ok"
            run_concurrently(
                spark,
                lambda: normalize_documents(
                    records_df.filter(~is_invalid).select("object_key"), load_id
                ),
                lambda: message_errors_table.add(
                    records_df.filter(is_invalid).drop("subject"), load_id
                ),
            )

    notifications_df = _parse_notification_events(
        stream_input(spark, data_dir, "arrival_events")
    )
    run_deduplicated_batches(
        notifications_df,
        "subject",
        process_batch,
        lake.checkpoint("normalize_on_arrival"),
        every,
    )
    return select_preview_fields(items_table.read(), ("id", "snippet.title"))
