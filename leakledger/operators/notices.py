"""Notices: one record per announcement, from HTML detail pages or JSON feed records.

Both formats produce the same columns: sha256, sitename, company, title, contents,
company_url, contents_url, date_upload, parse_error. Missing text is '' (never NULL);
parse_error is NULL or the first problem found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.functions.dates import is_bad_date, normalize_date
from leakledger.functions.feeds import FEED_RECORD_TYPE, feed_records_udf
from leakledger.functions.html import detail_fields_udf
from leakledger.functions.stored_text import stored_text_udf
from leakledger.functions.text import (collapse_whitespace, empty_if_null, redact_emails,
                                       strip_line_feeds, strip_link_marker)
from leakledger.operators.joins import spread
from leakledger.schemas import FEED_FIELDS, NOTICE_COLUMNS

PROFILE_COLUMNS = ["heading_selector", "block_selector", "url_label", "date_label",
                   "date_format"]


def clean_page_text(value, mode: str = "markup"):
    """Emails redacted on the raw markup, then white space collapsed."""
    return collapse_whitespace(redact_emails(value, mode))


def with_profiles(files: DataFrame, profiles: DataFrame, data_type: str | None = None) -> DataFrame:
    """Attach each capture file's site profile by exact site name (inner join)."""
    prof = profiles.select("sitename", "data_type", *PROFILE_COLUMNS)
    if data_type is not None:
        prof = prof.where(F.col("data_type") == data_type)
    return files.join(prof, "sitename", "inner")


def extract_detail_fields(pages: DataFrame, labels=None, nested_only: bool = False,
                          text_col: str = "text") -> DataFrame:
    """Add struct column `fields` from one parse of each page.

    pages needs text_col and the profile's heading_selector and block_selector, and
    url_label / date_label when labels is None. The UDF is marked non-deterministic so
    that reading several fields of its result never runs it twice.
    """
    if labels is None:
        label_col = F.array(F.col("url_label"), F.col("date_label"))
    else:
        label_col = F.array(*[F.lit(x) for x in labels])
    udf = detail_fields_udf.asNondeterministic()
    return spread(pages).withColumn(
        "fields", udf(F.col(text_col), F.col("heading_selector"), F.col("block_selector"),
                      label_col, F.lit(bool(nested_only))))


def _html_notice(fields, length, date_format, sha256, sitename):
    """The notice struct of one parsed HTML page."""
    date_text = fields["values"][1]["value"]
    date_upload = normalize_date(date_text, date_format)
    empty = length == 0
    return F.struct(
        sha256.alias("sha256"), sitename.alias("sitename"),
        F.when(empty, "").otherwise(fields["company"]).alias("company"),
        F.lit("").alias("title"),
        F.when(empty, "").otherwise(fields["contents"]).alias("contents"),
        F.when(empty, "").otherwise(fields["values"][0]["value"]).alias("company_url"),
        F.lit("").alias("contents_url"),
        F.when(empty, "").otherwise(date_upload).alias("date_upload"),
        F.when(empty, "empty_body")
         .when(~fields["heading_found"], "missing_heading")
         .when(~fields["block_found"], "missing_block")
         .when(is_bad_date(date_text, date_upload), "bad_date")
         .alias("parse_error"),
    )


def _feed_notice(rec, sha256, sitename):
    """The notice struct of one feed record.

    Line feeds are removed from name, title, content and desc (CR kept, no space
    added); contents is content when present, even empty, else desc; the link marker is
    removed from url; NULL becomes ''. Error rows keep their parse_error.
    """
    content = strip_line_feeds(rec["content"])
    desc = strip_line_feeds(rec["desc"])
    return F.struct(
        sha256.alias("sha256"), sitename.alias("sitename"),
        empty_if_null(strip_line_feeds(rec["name"])).alias("company"),
        empty_if_null(strip_line_feeds(rec["title"])).alias("title"),
        F.coalesce(content, desc, F.lit("")).alias("contents"),
        F.lit("").alias("company_url"),
        empty_if_null(strip_link_marker(rec["url"])).alias("contents_url"),
        empty_if_null(rec["date"]).alias("date_upload"),
        rec["parse_error"].alias("parse_error"),
    )


def _feed_records_col(length, records):
    empty_row = F.array(F.struct(
        F.lit(1).alias("record_no"),
        *[F.lit(None).cast("string").alias(f) for f in FEED_FIELDS],
        F.lit("empty_body").alias("parse_error")).cast(FEED_RECORD_TYPE))
    return F.when(length == 0, empty_row).otherwise(records)


def html_notices(files: DataFrame, nested_only: bool = False) -> DataFrame:
    """Notices of HTML capture files that already carry their site profile columns.

    files: sha256, sitename, length, value (decoded text) and PROFILE_COLUMNS. Emails are
    redacted on the raw markup, white space collapsed, then the page is parsed once.
    """
    pages = files.select("sha256", "sitename", "length", "date_format",
                         "heading_selector", "block_selector", "url_label", "date_label",
                         clean_page_text(F.col("value")).alias("text"))
    parsed = extract_detail_fields(pages, nested_only=nested_only)
    notice = _html_notice(F.col("fields"), F.col("length"), F.col("date_format"),
                          F.col("sha256"), F.col("sitename"))
    return parsed.select(notice.alias("n")).select("n.*")


def json_feed_records(files: DataFrame) -> DataFrame:
    """One row per feed record of each file: sha256, sitename, record_no, fields, parse_error.

    files: sha256, sitename, length, value. A zero-byte file gives one 'empty_body' row.
    """
    records = feed_records_udf.asNondeterministic()(F.col("value"))
    with_records = spread(files).select(
        "sha256", "sitename", _feed_records_col(F.col("length"), records).alias("recs"))
    return with_records.select("sha256", "sitename", F.inline("recs"))


def normalize_feed_records(records: DataFrame) -> DataFrame:
    """Feed records (as json_feed_records gives them) mapped to the notice columns."""
    rec = F.struct(*[F.col(c) for c in FEED_FIELDS + ["parse_error"]])
    notice = _feed_notice(rec, F.col("sha256"), F.col("sitename"))
    return records.select(notice.alias("n")).select("n.*")


def json_notices(files: DataFrame) -> DataFrame:
    return normalize_feed_records(json_feed_records(files))


def notice_lists(files: DataFrame, profiles: DataFrame, nested_only: bool = False,
                 keep: tuple = ()) -> DataFrame:
    """One row per capture file of an html or json site: the columns of `keep` and notices,
    an array with the file's notices (empty for a feed without records).

    files: capture files with sha256, sitename, length and value. One scan and one Python pass
    serve both formats.
    """
    joined = with_profiles(files, profiles).where(F.col("data_type").isin("html", "json"))
    is_html = F.col("data_type") == "html"
    is_json = F.col("data_type") == "json"
    staged = spread(joined.select(
        "sha256", "sitename", "length", "data_type", *PROFILE_COLUMNS,
        *(c for c in keep if c not in ("sha256", "sitename", "length")),
        F.when(is_html, clean_page_text(F.col("value"))).otherwise(F.col("value")).alias("text")))
    # non-deterministic so that reading several fields of its result never runs it twice
    parsed = staged.withColumn("parsed", stored_text_udf.asNondeterministic()(
        is_json, F.col("text"), F.col("heading_selector"), F.col("block_selector"),
        F.array("url_label", "date_label"), F.lit(bool(nested_only)))).select("*", "parsed.*") \
        .withColumn("recs", _feed_records_col(F.col("length"), F.col("records")))
    html_notice = _html_notice(F.col("fields"), F.col("length"), F.col("date_format"),
                               F.col("sha256"), F.col("sitename"))
    feed_notices = F.transform(F.col("recs"),
                               lambda r: _feed_notice(r, F.col("sha256"), F.col("sitename")))
    return parsed.select(*keep, F.when(is_html, F.array(html_notice)).otherwise(feed_notices)
                         .alias("notices"))


def notices_by_profile(files: DataFrame, profiles: DataFrame, nested_only: bool = False,
                       keep: tuple = ()) -> DataFrame:
    """Every capture file normalised by its site's profile: html, json, or nothing.

    files: capture files with sha256, sitename, length and value. Sites whose profile is
    'raw', or that have no profile, give no rows. A page gives its one notice, a feed file one
    for each record. Columns named in `keep` are carried through from the file row.
    """
    rows = notice_lists(files, profiles, nested_only, keep).select(*keep, F.explode("notices").alias("n"))
    return rows.select(*[F.col("n")[c].alias(c) for c in NOTICE_COLUMNS], *keep)
