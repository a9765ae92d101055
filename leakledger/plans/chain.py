"""From captures to stored notices, through the Parquet raw store or the crawler's file tree."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leakledger.functions.text import utf8_text
from leakledger.operators.captures import meta_rows, store_rows
from leakledger.operators.notices import notices_by_profile
from leakledger.plans.captures import distinct_captures
from leakledger.plans.common import load
from leakledger.plans.notices import stamp
from leakledger.schemas import NOTICE_COLUMNS
from leakledger.session import drop_scratch, scratch_dir, scratch_table, use_utc
from leakledger.sources.raw_store import capture_files, read_parquet_store, read_store_tree
from leakledger.sources.sinks import append_capture_meta, append_notices, write_raw_store

log = logging.getLogger(__name__)


def capture_to_notice_store(spark: SparkSession, folder: str, target: str | None = None,
                            stored_at=None) -> DataFrame:
    """The daily chain: store the crawl's captures, then the notices of the stored pages.

    Below target each run adds its own part, named by its store time: bodies unchanged in
    captures/run=<time> by date, web_type and sitename, then their metadata in
    capture_log/run=<time>, then the notices read back from those bodies, one folder per
    category, in notices/web_type=<category>/run=<time>. A second run with the same time
    stops before it stores anything twice. Without a target the run is kept in the
    checkpoint folder. Returns the run's notices with web_type and date.
    """
    stored = stamp(stored_at)
    run = "".join(c for c in stored if c.isalnum())
    target = (target or scratch_dir(spark, "notice-chain")).rstrip("/")
    captures, built = scratch_table(distinct_captures(load(spark, folder, "responses")), "captures")
    pages = f"{target}/captures/run={run}"
    write_raw_store(store_rows(captures), pages, mode="error")
    append_capture_meta(meta_rows(captures), f"{target}/capture_log/run={run}", stored)
    drop_scratch(spark, built)
    files = read_parquet_store(spark, pages).withColumn("value", utf8_text(F.col("body")))
    notices = notices_by_profile(files.drop("body"), load(spark, folder, "site_profiles"),
                                 keep=("web_type", "date"))
    append_notices(notices.withColumn("run", F.lit(run)), f"{target}/notices", stored,
                   partition_by=("web_type", "run"))
    # declared, so that a site or day made of digits stays text
    schema = StructType([StructField(c, StringType())
                         for c in (*NOTICE_COLUMNS, "date", "web_type", "run")])
    kept = spark.read.schema(schema).parquet(f"{target}/notices").where(F.col("run") == run)
    return kept.select("web_type", "date", *NOTICE_COLUMNS)


def file_tree_notices(spark: SparkSession, root: str, profiles: DataFrame, date: str | None = None,
                      web_type: str | None = None, sitename: str | None = None,
                      target: str | None = None, stored_at=None) -> DataFrame:
    """Notices of the crawler's own folder tree, one file per capture, below root/data/raw.

    date, web_type and sitename choose a part of the tree; only its folders are listed. A part
    that doesn't exist gives no rows and a warning. With a target, the notices are appended
    there with one store time.
    """
    use_utc(spark)
    tree = read_store_tree(spark, root, date, web_type, sitename)
    if tree is None:
        log.warning("no raw data for %s/%s/%s", date or "*", web_type or "*", sitename or "*")
        tree = spark.createDataFrame([], "path string, modification_time timestamp, "
                                         "length long, content binary")
    files = capture_files(tree).withColumn("value", utf8_text(F.col("content"))).drop("content")
    notices = notices_by_profile(files, profiles, keep=("date", "web_type"))
    if target is not None:
        append_notices(notices, target, stamp(stored_at))
    return notices.select("date", "web_type", *NOTICE_COLUMNS)
