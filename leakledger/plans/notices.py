"""Notice extraction jobs over the raw page store and the site profiles."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.functions.dates import is_bad_date, normalize_date
from leakledger.functions.ids import capture_id, parse_iso_time
from leakledger.functions.text import (collapse_whitespace, count_emails, redact_emails,
                                       utf8_text)
from leakledger.operators.notices import (PROFILE_COLUMNS, clean_page_text,
                                          extract_detail_fields, html_notices,
                                          json_feed_records as feed_records_of,
                                          json_notices, normalize_feed_records,
                                          notices_by_profile, with_profiles)
from leakledger.plans.common import load, store_files
from leakledger.plans.notice_store import current_notices
from leakledger.sources.raw_store import STORE_PREFIX, capture_files
from leakledger.schemas import NOTICE_COLUMNS
from leakledger.session import drop_scratch, scratch_table
from leakledger.sources.sinks import (STORE_KEYS, append_notices, clustered_for_write, empty_partition,
                                      folder_names, partition_values, replace_partitions)

log = logging.getLogger(__name__)


def _profiled_files(spark, folder, data_type, date=None, web_type=None, sitename=None):
    files = store_files(spark, folder, date, web_type, sitename)
    return with_profiles(files, load(spark, folder, "site_profiles"), data_type)


def _cleaned_html_pages(spark, folder, mode="markup"):
    pages = _profiled_files(spark, folder, "html")
    return pages.select("sha256", "sitename", "length", *PROFILE_COLUMNS,
                        clean_page_text(F.col("value"), mode).alias("text"))


# ------------------------------------------------------------ page cleaning

def redact_emails_job(spark: SparkSession, folder: str, mode: str = "markup",
                      target: str | None = None) -> DataFrame:
    """Each HTML capture file with its email addresses replaced by one space.

    Returns sha256, sitename, text, redactions. With a target, the redacted copy of the
    store is written there as Parquet; the original files are never changed.
    """
    pages = _profiled_files(spark, folder, "html")
    out = pages.select("sha256", "sitename",
                       redact_emails(F.col("value"), mode).alias("text"),
                       count_emails(F.col("value"), mode).alias("redactions"))
    if target is not None:
        redacted = pages.select("date", "web_type", "sitename", "sha256",
                                redact_emails(F.col("value"), mode).alias("text"))
        clustered_for_write(redacted, STORE_KEYS) \
            .write.mode("overwrite").partitionBy(*STORE_KEYS).parquet(target)
    return out


def normalize_page_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Each HTML capture file's text with white-space runs collapsed and ends trimmed."""
    pages = _profiled_files(spark, folder, "html")
    return pages.select("sha256", "sitename", collapse_whitespace(F.col("value")).alias("text"))


def email_exposure_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and store day: HTML pages, pages with addresses, addresses redacted."""
    pages = _profiled_files(spark, folder, "html")
    counted = pages.select("sitename", "date", count_emails(F.col("value")).alias("n"))
    return counted.groupBy("sitename", "date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("n") > 0, 1)).alias("pages_with_email"),
        F.sum("n").cast("long").alias("addresses"))


# ------------------------------------------------------------ field extraction

def _parsed_pages(spark, folder, labels=None, nested_only=False):
    return extract_detail_fields(_cleaned_html_pages(spark, folder), labels, nested_only)


def extract_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Company name from the heading of each HTML detail page."""
    parsed = _parsed_pages(spark, folder, labels=[])
    return parsed.select("sha256", "sitename", F.col("fields.company").alias("company"),
                         F.col("fields.heading_found").alias("found"))


def extract_block_text(spark: SparkSession, folder: str) -> DataFrame:
    """All text of each detail page's description block, labels included."""
    parsed = _parsed_pages(spark, folder, labels=[])
    return parsed.select("sha256", "sitename", F.col("fields.contents").alias("contents"),
                         F.col("fields.block_found").alias("found"))


def extract_labelled_values(spark: SparkSession, folder: str, labels=None,
                            nested_only: bool = False) -> DataFrame:
    """One row per page and label: the value beside the bold label, and whether found.

    By default the labels are each site's url_label and date_label.
    """
    parsed = _parsed_pages(spark, folder, labels, nested_only)
    return parsed.select("sha256", F.inline("fields.values"))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's received-date text as yyyyMMdd by the site's date format."""
    parsed = _parsed_pages(spark, folder)
    dated = parsed.select("sha256", "date_format",
                          F.col("fields.values")[1]["value"].alias("date_text"))
    day = normalize_date(F.col("date_text"), F.col("date_format"))
    return dated.select("sha256", "date_text", day.alias("date_upload"),
                        is_bad_date(F.col("date_text"), day).alias("bad_date"))


def extraction_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per HTML site and store day: pages, and how many yielded each extracted field.

    Counts pages whose heading and description block were found, whose website and
    received-date labels matched, and whose date text was readable by the site's date
    format. When a site changes its page template its selectors stop matching, and the
    counts for that day fall while pages keep arriving.
    """
    pages = _profiled_files(spark, folder, "html")
    cleaned = pages.select("sitename", "date", *PROFILE_COLUMNS,
                           clean_page_text(F.col("value")).alias("text"))
    parsed = extract_detail_fields(cleaned)
    website, received = F.col("fields.values")[0], F.col("fields.values")[1]
    readable = normalize_date(received["value"], F.col("date_format")) != ""
    return parsed.groupBy("sitename", "date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("fields.heading_found"), 1)).alias("headings"),
        F.count(F.when(F.col("fields.block_found"), 1)).alias("blocks"),
        F.count(F.when(website["matched"], 1)).alias("websites"),
        F.count(F.when(received["matched"], 1)).alias("received_dates"),
        F.count(F.when(readable, 1)).alias("readable_dates"))


# ------------------------------------------------------------ raw store reads

def raw_store_scan(spark: SparkSession, folder: str, date: str | None = None,
                   web_type: str | None = None, sitename: str | None = None) -> DataFrame:
    """The raw store as text, one row per capture file, optionally one slice."""
    files = store_files(spark, folder, date, web_type, sitename)
    return files.select("sha256", "date", "web_type", "sitename", "value")


def json_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored JSON feed file as one row per record, with error rows."""
    files = _profiled_files(spark, folder, "json")
    records = feed_records_of(files.select("sha256", "sitename", "length", "value"))
    return records.select("sha256", "sitename", "record_no", "name", "title", "content",
                          "desc", "url", "date", "parse_error")


def json_feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """JSON feed records mapped to the notice columns."""
    return normalize_feed_records(json_feed_records(spark, folder))


# ------------------------------------------------------------ notice jobs

def stamp(stored_at: datetime | str | None) -> str:
    """A store time as ISO text with six fraction digits."""
    if stored_at is None:
        stored_at = datetime.utcnow()
    if isinstance(stored_at, str):
        stored_at = datetime.fromisoformat(stored_at)
    return stored_at.replace(tzinfo=None).isoformat(timespec="microseconds")


def _warn_if_empty(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        log.warning("no raw data for %s", what)


def html_notices_site_day(spark: SparkSession, folder: str, date: str | None = None,
                          sitename: str | None = None, web_type: str = "ransomware",
                          stored_at=None, target: str | None = None) -> DataFrame:
    """Notices of one day, category and HTML site: one per capture file.

    Only that slice of the store is read. With a target, the rows are appended to the
    notice store with one timestamp_store; a re-run appends them again. Without a date
    and site, the slice of an HTML site holding most capture files is taken.
    """
    if date is None or sitename is None:
        date, sitename = busiest_slice(spark, folder, "html", web_type)
    files = store_files(spark, folder, date, web_type, sitename)
    profile = load(spark, folder, "site_profiles").where(F.col("sitename") == sitename)
    joined = files.join(profile.select("sitename", *PROFILE_COLUMNS), "sitename")
    out = html_notices(joined).select(*NOTICE_COLUMNS)
    _warn_if_empty(files.select("sha256"), f"{date}/{web_type}/{sitename}")
    if target is not None:
        append_notices(out, target, stamp(stored_at))
    return out


def json_notices_site_day(spark: SparkSession, folder: str, date: str | None = None,
                          sitename: str | None = None, web_type: str = "ransomware",
                          stored_at=None, target: str | None = None) -> DataFrame:
    """Notices of one day, category and JSON site: one per feed record.

    Without a date and site, the slice of a JSON site holding most capture files is taken.
    """
    if date is None or sitename is None:
        date, sitename = busiest_slice(spark, folder, "json", web_type)
    files = store_files(spark, folder, date, web_type, sitename)
    out = json_notices(files.select("sha256", F.lit(sitename).alias("sitename"),
                                    "length", "value")).select(*NOTICE_COLUMNS)
    _warn_if_empty(files.select("sha256"), f"{date}/{web_type}/{sitename}")
    if target is not None:
        append_notices(out, target, stamp(stored_at))
    return out


def busiest_slice(spark: SparkSession, folder: str, data_type: str,
                  web_type: str = "ransomware") -> tuple[str, str]:
    """(date, sitename) of the store slice with most capture files among sites of a type."""
    files = capture_files(load(spark, folder, "raw_files").select("path")) \
        .select("date", "sitename", "web_type")
    prof = load(spark, folder, "site_profiles").where(F.col("data_type") == data_type)
    top = (files.where(F.col("web_type") == web_type)
           .join(prof.select("sitename"), "sitename")
           .groupBy("date", "sitename").count()
           .orderBy(F.desc("count"), "date", "sitename").first())
    return (top["date"], top["sitename"]) if top else ("19700101", "")


def notices_all_sites(spark: SparkSession, folder: str, stored_at=None,
                      target: str | None = None) -> DataFrame:
    """Every capture file of the store normalised by its site's profile."""
    out = notices_by_profile(store_files(spark, folder), load(spark, folder, "site_profiles"))
    if target is not None:
        append_notices(out, target, stamp(stored_at))
    return out


def _store_range(spark: SparkSession, folder: str, from_date: str, to_date: str) -> DataFrame:
    """Capture files whose path day lies in [from_date, to_date], with decoded text.

    For yyyyMMdd bounds a path range is applied first, which the Parquet scan can use
    to skip data: every path of a day in range sorts at or after 'data/raw/<from>' and
    before 'data/raw/<to>0', since '/' sorts before every digit. The exact day test
    follows.
    """
    raw = load(spark, folder, "raw_files")
    if from_date.isdigit() and to_date.isdigit():
        raw = raw.where((F.col("path") >= f"{STORE_PREFIX}/{from_date}")
                        & (F.col("path") < f"{STORE_PREFIX}/{to_date}0"))
    files = capture_files(raw).where(F.col("date").between(from_date, to_date))
    return files.withColumn("value", utf8_text(F.col("content"))).drop("content")


def notices_backfill_range(spark: SparkSession, folder: str, from_date: str = "00000000",
                           to_date: str = "99999999", target: str | None = None,
                           run: str | None = None, days_at_once: int = 30) -> DataFrame:
    """Notices of the capture files whose store day lies in [from_date, to_date].

    With a target partitioned by day, the days in range are replaced there, some at a time,
    and days of the target that give no rows any more are emptied; days outside the range are
    untouched. A run that is given a name notes its finished days beside them. Started again
    under that name after a stop, it goes on with the others.
    """
    files = _store_range(spark, folder, from_date, to_date)
    profiles = load(spark, folder, "site_profiles")
    if target is not None:
        stored = partition_values(spark, target, "date")
        # one short text for each day
        days = {r[0] for r in files.select("date").distinct().collect()} \
            | {d for d in stored if from_date <= d <= to_date}
        days = sorted(days - (finished_days(spark, target, run) if run else set()))
        for at in range(0, len(days), days_at_once):
            some = days[at:at + days_at_once]
            part, path = scratch_table(notices_by_profile(
                _store_range(spark, folder, some[0], some[-1]).where(F.col("date").isin(some)),
                profiles, keep=("date",)), "backfilled-days")
            replace_partitions(part, target, ["date"])
            given = {r[0] for r in part.select("date").distinct().collect()}
            for day in stored.intersection(some) - given:
                empty_partition(part, target, "date", day)
            drop_scratch(spark, path)
            if run:
                spark.createDataFrame([(run, day) for day in some], FINISHED_DAYS) \
                    .coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{FINISHED}")
    return notices_by_profile(files, profiles, keep=("date",))


#: Where a target notes the days that named runs have finished; readers of the target skip it.
FINISHED, FINISHED_DAYS = "_finished_days", "run string, date string"


def finished_days(spark: SparkSession, target: str, run: str) -> set[str]:
    """Days that a backfill of this name has replaced."""
    path = f"{target.rstrip('/')}/{FINISHED}"
    if not folder_names(spark, path):
        return set()
    return {r["date"] for r in spark.read.schema(FINISHED_DAYS).parquet(path).where(F.col("run") == run)
            .select("date").distinct().collect()}


def notice_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice with the logged visit its capture came from.

    Of the log documents of a capture id, the one stored first is used (ties: the earliest
    visit, then least URLs and status; missing values last), found by a partial aggregation.
    id_valid tells whether the capture id is the hash of the logged visit second and URL.
    Notices without a log document stay, with log_rows 0.
    """
    logged = load(spark, folder, "capture_log").select(
        "sha256", parse_iso_time(F.col("timestamp_store")).alias("stored_at"),
        parse_iso_time(F.col("timestamp")).alias("visited_at"),
        F.col("response.url").alias("response_url"), F.col("request.url").alias("request_url"),
        F.col("response.status_code").alias("status_code"))
    nulls_last = [x for c in logged.columns[1:] for x in (F.col(c).isNull().alias(f"no_{c}"), c)]
    first = logged.groupBy("sha256").agg(F.count(F.lit(1)).alias("log_rows"),
                                         F.min(F.struct(*nulls_last)).alias("v"))
    notices = current_notices(spark, folder)
    return notices.select("sha256", "sitename", "company", "path").join(first, "sha256", "left") \
        .select("sha256", "sitename", "company", "path", "v.visited_at", "v.request_url",
                "v.response_url", "v.status_code",
                F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
                (F.col("sha256") == capture_id(F.col("v.visited_at"), F.col("v.response_url")))
                .alias("id_valid"))


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct capture files per site and parse error ('ok' for none)."""
    notices = current_notices(spark, folder)
    return notices.groupBy("sitename", F.coalesce("parse_error", F.lit("ok")).alias("parse_error")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sha256").alias("files"))


__all__ = ["busiest_slice", "email_exposure_by_site", "extract_block_text",
           "extract_headings", "extract_labelled_values", "extraction_coverage_daily",
           "html_notices_site_day",
           "json_feed_normalize", "json_feed_records", "json_notices_site_day",
           "normalize_dates", "normalize_page_whitespace", "notice_provenance", "notices_all_sites",
           "notices_backfill_range", "parse_error_summary", "raw_store_scan",
           "redact_emails_job", "stamp", "utf8_text"]
