"""Bulk imports that seed the lake from a few very large export files, each read in parallel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.json import json_elements, json_member, variant_type_name
from trendlake.operators.csv_files import explode_records
from trendlake.operators.mapping import apply_mapping, identity_mappings
from trendlake.schemas import CLEANSED_TYPES
from trendlake.sources.json_lines import read_json_lines
from trendlake.sources.lake import Lake
from trendlake.sources.large_csv import RANGE_BYTES, list_csv_files, read_csv_parts
from trendlake.sources.routed import ROUTE_COLUMN, Route, write_routed
from trendlake.sources.storage import Storage

DUMP_TYPES = {**CLEANSED_TYPES, "loaded_at": "timestamp_ntz"}

# `record_no` is a quarantined record's position relative to the byte `offset` in its source file.
_QUARANTINE_TYPES = {
    "object_key": "string",
    "offset": "bigint",
    "record_no": "int",
    "record": "string",
}


def import_history_dump(
    spark: SparkSession,
    folder: str,
    lake: Lake | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Losslessly import a bulk CSV dump of the history, including multiline quoted values.

    Columns are matched by each file's header. Empty fields become null and quoted empty fields become ''.
    Valid rows overwrite `imported_history`. Records with an unclosed quote or the wrong number of fields
    go to `history_quarantine`. Compressed files are supported, but each is read by a single task.
    """
    if not Storage(spark, folder).is_folder():
        raise FileNotFoundError(f"There is no dump in {folder}")
    parts = read_csv_parts(list_csv_files(spark, folder), folder, range_bytes)
    header = F.transform(
        "header", lambda name: F.ltrim(name, F.lit("\N{BYTE ORDER MARK}"))
    )
    records = explode_records(
        parts.withColumn("header", header), list(DUMP_TYPES), empty_is_null=True
    )
    imported, _ = write_routed(
        apply_mapping(
            records,
            identity_mappings(DUMP_TYPES | _QUARANTINE_TYPES | {"is_whole": "boolean"}),
        ),
        F.col("is_whole"),
        Route("imported_history", list(DUMP_TYPES)),
        Route("history_quarantine", list(_QUARANTINE_TYPES)),
        (lake or Lake.scratch(spark)).table("history_import", [ROUTE_COLUMN, "region"]),
    )
    return imported.select(*DUMP_TYPES)


def _string_id(item: Column) -> Column:
    value = json_member(item, ["id"])
    return F.when(variant_type_name(value) == "string", value.cast("string"))


def import_response_log(
    spark: SparkSession, folder: str, lake: Lake | None = None
) -> DataFrame:
    """Import JSON Lines logs of chart responses and return each line's status, item count and video count.

    Valid responses overwrite `logged_responses` as variants that can be queried with SQL. Lines that are
    not a single JSON object go to `corrupt_log_lines` unchanged. Both tables record the source file name.
    """
    lines = read_json_lines(spark, folder).withColumnsRenamed(
        {"value": "response", "line": "corrupt_text"}
    )
    responses, corrupt_lines = write_routed(
        lines,
        F.col("response").isNotNull(),
        Route("logged_responses", ["source_file", "response"]),
        Route("corrupt_log_lines", ["source_file", "corrupt_text"]),
        (lake or Lake.scratch(spark)).table("response_import", [ROUTE_COLUMN]),
    )
    items = json_elements(json_member(F.col("response"), ["items"]))
    video_ids = F.array_distinct(F.array_compact(F.transform(items, _string_id)))
    response_stats = responses.select(
        "source_file",
        F.when(items.isNull(), "no_items").otherwise("page").alias("status"),
        F.array_size(items).cast("bigint").alias("n_items"),
        F.array_size(video_ids).cast("bigint").alias("n_videos"),
    )
    return response_stats.unionByName(
        corrupt_lines.withColumn("status", F.lit("corrupt")), allowMissingColumns=True
    )
