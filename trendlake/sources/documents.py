"""Parsers for landed JSON documents and the event notifications for landed objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.json import json_string
from trendlake.functions.keys import decode_object_key
from trendlake.operators.documents import parse_documents
from trendlake.schemas import DOCUMENT_SCHEMA, LANDING_BUCKET, NOTIFICATION_SCHEMA


def parsed_documents(documents_df: DataFrame) -> DataFrame:
    """Replace `body` with a parsed `document` struct containing `items`, or null if parsing fails."""
    return parse_documents(
        documents_df, F.col("body"), DOCUMENT_SCHEMA, "document"
    ).drop("body")


def explode_items(parsed_df: DataFrame) -> DataFrame:
    """Explode each parsed document's `items` into rows with a zero-based `item_no` and a variant `item`."""
    return parsed_df.select(
        "*", F.posexplode("document.items").alias("item_no", "item")
    ).drop("document")


def parse_document_items(documents_df: DataFrame) -> DataFrame:
    """Parse raw documents and return one row per item."""
    return explode_items(parsed_documents(documents_df))


def find_invalid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the keys of documents that failed to parse ('unreadable') or lack an items array ('no_items')."""
    problem = F.when(F.col("document").isNull(), "unreadable").otherwise("no_items")
    return parsed_df.filter(F.col("document.items").isNull()).select(
        "object_key", problem.alias("problem")
    )


def parse_notification_records(events_df: DataFrame) -> DataFrame:
    """Return one row per notification record, with its bucket, decoded key and `status`.

    The status is 'ok' or 'missing_field'. A notification without records produces a single row with
    status 'no_records' if the body is a JSON object, or 'unreadable' otherwise.
    """
    messages_df = parse_documents(
        events_df, F.col("body"), NOTIFICATION_SCHEMA, "message", as_written=False
    )
    records_df = messages_df.select(
        "message_id",
        "received_at",
        F.col("message").isNotNull().alias("is_readable"),
        F.col("message.Records").alias("records"),
    ).select("*", F.posexplode_outer("records").alias("record_no", "record"))
    extracted_df = records_df.withColumns(
        {
            "bucket_name": json_string(F.col("record.s3.bucket.name")),
            "object_key": decode_object_key(json_string(F.col("record.s3.object.key"))),
        }
    )
    status = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("record_no").isNull(), "no_records")
        .when(
            F.col("bucket_name").isNull() | F.col("object_key").isNull(),
            "missing_field",
        )
        .otherwise("ok")
    )
    return extracted_df.select(
        "message_id",
        "received_at",
        "record_no",
        "bucket_name",
        "object_key",
        status.alias("status"),
    )


def filter_bucket_notifications(
    records_df: DataFrame, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Return the notification records that reference an object in `bucket`."""
    is_bucket_object = (F.col("bucket_name") == bucket) & F.col(
        "object_key"
    ).isNotNull()
    return records_df.filter(is_bucket_object).select(
        "object_key", "message_id", "received_at"
    )
