"""Column lists, default regions and the declared schemas of the lake's inputs."""

from collections.abc import Mapping

# Columns of a landing CSV file, in order, with their types after cleansing.
LANDING_TYPES = {
    "video_id": "string",
    "trending_date": "string",
    "title": "string",
    "channel_title": "string",
    "category_id": "bigint",
    "publish_time": "string",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "comment_count": "bigint",
    "thumbnail_link": "string",
    "comments_disabled": "boolean",
    "ratings_disabled": "boolean",
    "video_error_or_removed": "boolean",
    "description": "string",
}
LANDING_COLUMNS = tuple(LANDING_TYPES)
CLEANSED_TYPES = {**LANDING_TYPES, "region": "string"}

# Default regions requested during extraction and retained during cleansing.
EXTRACTED_REGIONS = ("US", "CA", "IN")
CLEANSED_REGIONS = ("ca", "gb", "us")

# Bucket that emits event notifications for newly landed objects.
LANDING_BUCKET = "chart-landing"


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


INPUT_SCHEMAS = {
    "video_statistics": to_ddl({**CLEANSED_TYPES, "loaded_at": "timestamp_ntz"}),
    "raw_statistics": to_ddl(
        {
            **dict.fromkeys(CLEANSED_TYPES, "string"),
            "source_key": "string",
            "landed_at": "timestamp_ntz",
        }
    ),
    "chart_pages": (
        "page_id bigint, run_id bigint, region_code string, fetched_at timestamp_ntz, "
        "page_token string, http_status int, body string"
    ),
    "landing_files": "object_key string, landed_at timestamp_ntz, csv_text string",
    "dimension_docs": "object_key string, landed_at timestamp_ntz, body string",
    "arrival_events": "message_id bigint, received_at timestamp_ntz, body string",
    "video_categories": (
        "category_id bigint, category_title string, assignable boolean, region string, "
        "loaded_at timestamp_ntz"
    ),
    "chart_regions": "region string, region_name string",
    "region_list_lines": "line_no bigint, line_text string",
}

# JSON schemas. Leaf fields are variants because producers send inconsistent types, and because only a
# variant distinguishes a missing key from an explicit null. Values with the wrong structure read as missing.
PAGE_SCHEMA = "struct<nextPageToken: variant, items: array<variant>>"
CHART_ITEM_SCHEMA = """struct<
    id: variant,
    snippet: struct<
        title: variant, channelTitle: variant, categoryId: variant, publishedAt: variant,
        description: variant, tags: array<variant>,
        thumbnails: struct<`default`: struct<url: variant>>>,
    statistics: struct<
        viewCount: variant, likeCount: variant, dislikeCount: variant, commentCount: variant>>"""
DOCUMENT_SCHEMA = "struct<items: array<variant>>"
DIMENSION_ITEM_SCHEMA = "struct<id: variant, snippet: struct<title: variant>>"
NOTIFICATION_SCHEMA = """struct<Records: array<struct<
    s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>>>"""
