"""Batch jobs that process storage event notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import LANDING_BUCKET
from trendlake.sources import catalog
from trendlake.sources.documents import (
    filter_bucket_notifications,
    parse_notification_records,
)
from trendlake.sources.inputs import read_documents, read_input
from trendlake.sources.lake import Lake

OBJECT_URI_SCHEME = "s3://"


def parse_object_events(events: DataFrame) -> DataFrame:
    """Return one row per notification record, with the URI of the object it references."""
    records = parse_notification_records(events)
    uri = F.concat(F.lit(OBJECT_URI_SCHEME), "bucket_name", F.lit("/"), "object_key")
    return records.select(
        *records.drop("status").columns, uri.alias("object_uri"), "status"
    )


def parse_arrival_events(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse notifications into the bucket, key and URI of each object that arrived.

    The table is partitioned by status, which quarantines all non-'ok' rows in a single pass. The
    `arrival_quarantine` view exposes them.
    """
    lake = lake or Lake.scratch(spark)
    object_events = parse_object_events(
        read_documents(spark, data_dir, "arrival_events")
    )
    arrivals_table = lake.table("arrivals", ["status"])
    arrivals_df = arrivals_table.write(object_events, "overwrite", rebalance=False)
    view_columns = {name: name for name in arrivals_df.columns}
    catalog.create_view(
        spark,
        lake.name("arrival_quarantine"),
        arrivals_table.name,
        view_columns,
        "status <> 'ok'",
    )
    return arrivals_df


def reconcile(
    events: DataFrame, landed_objects: DataFrame, bucket: str = LANDING_BUCKET
) -> DataFrame:
    """Reconcile notifications against `landed_objects`, which has `object_key` and `landed_at`."""
    combined_df = filter_bucket_notifications(
        parse_notification_records(events), bucket
    ).unionByName(
        landed_objects.select("object_key", "landed_at"), allowMissingColumns=True
    )
    object_stats = combined_df.groupBy("object_key").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_distinct("message_id").alias("n_messages"),
        F.min("received_at").alias("first_received_at"),
    )
    status = (
        F.when(F.col("n_messages") == 0, "unannounced")
        .when(F.col("landed_at").isNull(), "missing_object")
        .otherwise("matched")
    )
    return object_stats.select(
        "object_key", status.alias("status"), *object_stats.columns[1:]
    )


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag objects that have no notification and notifications whose object is missing."""
    files, documents = (
        read_input(spark, data_dir, name).select("object_key", "landed_at")
        for name in ("landing_files", "dimension_docs")
    )
    events = read_documents(spark, data_dir, "arrival_events")
    return reconcile(events, files.unionByName(documents))
