"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.session import use_utc
from leakledger.sources.raw_store import capture_files
from leakledger.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def row_fingerprint(responses: DataFrame) -> "F.Column":
    """SHA-256 over every column of a responses row (maps in key order)."""
    def header_text(c):
        return F.to_json(F.transform(
            F.array_sort(F.map_entries(F.col(c))),
            lambda e: F.struct(e["key"].alias("k"),
                               F.transform(e["value"], lambda v: F.base64(v)).alias("v"))))
    parts = [
        F.col("crawl_id"), F.col("web_type"), F.col("sitename"), F.col("kind"),
        F.col("page").cast("string"), F.col("request_method"), F.col("request_url"),
        header_text("request_headers"), F.col("status").cast("string"), F.col("url"),
        header_text("headers"), F.sha2(F.col("body"), 256),
        F.col("fetched_at").cast("long").cast("string"),
        F.date_format(F.col("fetched_at"), "SSSSSS"),
    ]
    return F.sha2(F.to_json(F.array(*[F.coalesce(p.cast("string"), F.lit("\u0000N"))
                                       for p in parts])), 256)


def store_files(spark: SparkSession, folder: str, date=None, web_type=None,
                sitename=None) -> DataFrame:
    """Capture files of the raw store with decoded text (column value)."""
    from leakledger.functions.text import utf8_text
    files = capture_files(load(spark, folder, "raw_files"), date, web_type, sitename)
    return files.withColumn("value", utf8_text(F.col("content"))).drop("content")
