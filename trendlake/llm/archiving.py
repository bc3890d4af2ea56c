"""Write web pages to WARC archives with payload deduplication, and list the archived pages."""

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.columns import column, with_pushdown_barrier
from trendlake.llm.batches import sanitize_text
from trendlake.llm.warc_source import read_warc, register_warc
from trendlake.operators.joins import join_lookup
from trendlake.session import broadcast_if_small, materialize
from trendlake.sources.storage import Storage

# Header values required by the WARC specification.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_RESPONSE_TYPE = "application/http; msgtype=response"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def base32_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32, 40 bits at a time."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*chunks),
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _record_id(page: Column, sha1: Column) -> Column:
    """Build a deterministic, name-based UUID so task retries and revisit references get the same ID."""
    md5_hex = F.md5(
        F.to_json(
            F.struct(
                page["page_id"].alias("id"),
                page["url"].alias("url"),
                sha1.alias("sha1"),
            )
        )
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Append one WARC record per row to the directory `path`, storing the ID in the Page-ID header.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written
    as a response, and the others as revisit records that refer to it and store no payload. Rows that
    share the lowest ID are all written as responses.

    Null HTML becomes an empty payload, a null URL becomes 'about:blank', and a null ID omits the header
    and sorts last. Pages and URLs are never truncated. Other columns are ignored, and empty input
    produces an empty directory. A path without a scheme is resolved the same way Spark resolves it.
    `captured_at` defaults to the current time.
    """
    page_id = column(id_column)
    url = F.coalesce(column(url_column), F.lit("about:blank"))
    page = F.struct(
        page_id.isNull().alias("unnamed"), page_id.alias("page_id"), url.alias("url")
    )
    df = pages_df.select(
        page.alias("page"), sanitize_text(html_column).cast("binary").alias("payload")
    )
    df = df.withColumn("sha1", with_pushdown_barrier(F.sha1("payload")))
    duplicates_df = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    df = df.join(
        broadcast_if_small(materialize(duplicates_df), max_rows=200_000), "sha1", "left"
    )

    page = F.col("page")
    original = F.col("original")
    sha1 = F.col("sha1")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(page["page_id"])
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, sha1),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_digest(sha1)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original, sha1)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "Content-Type": F.lit(_RESPONSE_TYPE),
        "Page-ID": page["page_id"].cast("string"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records_df = df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    register_warc(pages_df.sparkSession)
    records_df.write.format("warc").mode("append").save(
        Storage(pages_df.sparkSession, path).qualified_root()
    )


def read_archived_pages(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return one row per response or revisit record in the archives.

    Each row has `page_id` (as a string), `target_uri`, `record_type` and `refers_to`. `payload_bytes`
    and `payload_digest` are computed from the stored payload. For a revisit they come from the
    referenced response, and are null if that response is missing from the archives.
    """
    responses_df = materialize(
        read_warc(
            spark, path, "record_type = 'response'", extraHeaders="Page-ID", **options
        ).select(
            "page_id",
            "target_uri",
            "record_type",
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            with_pushdown_barrier(F.sha1("payload")).alias("sha1"),
        )
    )
    headers_df = read_warc(
        spark,
        path,
        "record_type = 'revisit'",
        extraHeaders="Page-ID",
        payloads="false",
        **options,
    )
    revisits_df = headers_df.select(
        "page_id", "target_uri", "record_type", F.col("refers_to").alias("record_id")
    )
    originals_df = responses_df.select(
        "record_id", F.col("page_id").alias("refers_to"), "payload_bytes", "sha1"
    )
    resolved_df = join_lookup(
        revisits_df, originals_df.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        base32_digest(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "target_uri",
    )
