"""Archive full JSON documents as nested, typed Parquet, for ad hoc queries the flat tables cannot serve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.documents import parse_objects
from trendlake.operators.nested import (
    FIELDS_SCHEMA,
    MAX_DEPTH,
    MAX_FIELDS,
    Shape,
    infer_fields,
    explode_scalars,
    cast_variant,
)
from trendlake.session import Steps, create_literal_df, run_concurrently
from trendlake.sources.inputs import read_documents
from trendlake.sources.lake import Lake
from trendlake.sources.table import Table


def archive_documents(
    documents: DataFrame,
    archive: Table,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> None:
    """Overwrite the archive with one row per JSON object body, stored in the nested column `document`.

    `<archive>_fields` lists the value kinds at each path, and `<archive>_unreadable` the keys of other bodies.
    """
    spark, document = archive.spark, F.col("document")
    with Steps() as steps:
        # Parquet shreds a top-level variant into columns, which turns integers mixed with fractional
        # values into decimals. Wrapping the variant in an array stores it unchanged.
        parsed_df = parse_objects(documents, F.col("body"), "document").drop("body")
        wrapped_df = steps.store(parsed_df.withColumn("document", F.array(document)))
        parsed_df = wrapped_df.withColumn("document", document[0])
        valid_df = parsed_df.filter(document.isNotNull())
        invalid_df = parsed_df.filter(document.isNull()).select("object_key")
        fields = infer_fields(valid_df, "document", max_fields, max_depth)
        nested_df = valid_df.withColumn(
            "document", cast_variant(document, Shape.of(fields))
        )
        fields_df = create_literal_df(
            spark, [row.asDict() for row in fields], FIELDS_SCHEMA
        )
        run_concurrently(
            spark,
            lambda: archive.write(nested_df, "overwrite"),
            lambda: archive.beside("fields").write(fields_df, "overwrite"),
            lambda: archive.beside("unreadable").write(
                invalid_df, "overwrite", rebalance=True
            ),
        )


def read_archived_values(archive: Table) -> DataFrame:
    """Return every scalar in the archived documents, with its JSON Pointer and type."""
    shape = Shape.of(archive.beside("fields").read().collect())
    return explode_scalars(
        archive.read().select("object_key", "document"), "document", shape
    )


def archive_nested_documents(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Archive landed documents as nested Parquet, preserving mixed types at any depth, and return their values.

    `max_fields` and `max_depth` limit only the schema. Values beyond them are still stored and returned.
    """
    archive = (lake or Lake.scratch(spark)).table("document_archive")
    archive_documents(
        read_documents(spark, data_dir, "dimension_docs"),
        archive,
        max_fields,
        max_depth,
    )
    return read_archived_values(archive)
