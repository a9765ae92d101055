"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from pyspark.sql import types as T

HEADER_MAP_RAW = T.MapType(T.StringType(), T.ArrayType(T.BinaryType()))
HEADER_MAP = T.MapType(T.StringType(), T.StringType())

SEEDS = T.StructType([
    T.StructField("web_type", T.StringType()),
    T.StructField("sitename", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
])

SITE_RULES = T.StructType([
    T.StructField("sitename", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("template", T.StringType()),
    T.StructField("page_from", T.IntegerType()),
    T.StructField("page_to", T.IntegerType()),
    T.StructField("selector", T.StringType()),
    T.StructField("end_marker", T.StringType()),
    T.StructField("next_kind", T.StringType()),
])

SITE_PROFILES = T.StructType([
    T.StructField("sitename", T.StringType()),
    T.StructField("web_type", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("heading_selector", T.StringType()),
    T.StructField("block_selector", T.StringType()),
    T.StructField("url_label", T.StringType()),
    T.StructField("date_label", T.StringType()),
    T.StructField("date_format", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("web_type", T.StringType()),
    T.StructField("sitename", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("request_method", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("request_headers", HEADER_MAP_RAW),
    T.StructField("status", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", HEADER_MAP_RAW),
    T.StructField("body", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

REQUEST_RECORD = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("header", HEADER_MAP),
])

RESPONSE_RECORD = T.StructType([
    T.StructField("status_code", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("header", HEADER_MAP),
])

CAPTURE_LOG = T.StructType([
    T.StructField("sha256", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("timestamp_store", T.StringType()),
    T.StructField("request", REQUEST_RECORD),
    T.StructField("response", RESPONSE_RECORD),
    T.StructField("tag", T.StructType([T.StructField("web_type", T.StringType())])),
])

NOTICE_COLUMNS = ["sha256", "sitename", "company", "title", "contents", "company_url",
                  "contents_url", "date_upload", "parse_error"]

NOTICES = T.StructType([T.StructField(c, T.StringType()) for c in NOTICE_COLUMNS])

NOTICE_ARCHIVE = T.StructType(
    [T.StructField(c, T.StringType()) for c in NOTICE_COLUMNS if c != "parse_error"]
    + [T.StructField("timestamp_store", T.StringType())])

REQUEST_COLUMNS = ["crawl_id", "web_type", "sitename", "kind", "page", "method", "url"]

REQUESTS = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("web_type", T.StringType()),
    T.StructField("sitename", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
])

FEED_FIELDS = ["name", "title", "content", "desc", "url", "date"]

TABLE_SCHEMAS = {
    "seeds": SEEDS,
    "site_rules": SITE_RULES,
    "site_profiles": SITE_PROFILES,
    "responses": RESPONSES,
    "raw_files": RAW_FILES,
    "capture_log": CAPTURE_LOG,
    "notice_archive": NOTICE_ARCHIVE,
}
