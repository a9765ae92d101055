"""Capture records built from HTTP responses, as projections with no Python.

A capture is one stored item response: its id (a hash of visit second and URL), visit
times, the URL authority, the raw store path and a metadata record holding the request,
the response with first header values, and a tag with the category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakledger.functions.ids import (capture_id, raw_path, visit_day_text,
                                      visit_timestamp_text)
from leakledger.functions.text import utf8_text
from leakledger.functions.urls import url_authority

CAPTURE_COLUMNS = ["sha256", "timestamp", "date", "domain", "sitename", "web_type",
                   "raw_path", "request_method", "request_url", "status_code", "url",
                   "length"]


def is_successful(status: Column) -> Column:
    """Status 200 to 299: the responses a crawl framework hands to a parse step."""
    return status.between(200, 299)


def is_capture(responses: DataFrame) -> Column:
    """Successful item responses, the ones that are stored as captures."""
    return (responses["kind"] == "item") & is_successful(responses["status"])


def keep_successful(responses: DataFrame) -> DataFrame:
    return responses.where(is_successful(F.col("status")))


def first_header_values(headers: Column) -> Column:
    """map<name, array<bytes>> -> map<name, text>: the first value of each header.

    An entry with no value gives NULL; invalid UTF-8 bytes become U+FFFD.
    """
    return F.transform_values(
        headers, lambda k, v: utf8_text(F.try_element_at(v, F.lit(1))))


def response_record(status: Column, url: Column, headers: Column) -> Column:
    return F.struct(status.alias("status_code"), url.alias("url"),
                    first_header_values(headers).alias("header"))


def request_record(method: Column, url: Column, headers: Column) -> Column:
    return F.struct(method.alias("method"), url.alias("url"),
                    first_header_values(headers).alias("header"))


def build_captures(responses: DataFrame) -> DataFrame:
    """Capture rows of successful item responses.

    Keeps the body and a `meta` struct for the metadata log beside the flat columns.
    The session time zone must be UTC.
    """
    items = responses.where(is_capture(responses))
    sha = capture_id(F.col("fetched_at"), F.col("url"))
    with_id = items.select("*", sha.alias("sha256"),
                           visit_timestamp_text(F.col("fetched_at")).alias("timestamp"),
                           visit_day_text(F.col("fetched_at")).alias("date"))
    return with_id.select(
        "sha256", "timestamp", "date",
        url_authority(F.col("url")).alias("domain"),
        "sitename", "web_type",
        raw_path(F.col("date"), F.col("web_type"), F.col("sitename"), F.col("sha256"))
        .alias("raw_path"),
        "request_method", "request_url",
        F.col("status").alias("status_code"), "url",
        F.length(F.col("body")).cast("long").alias("length"),
        F.col("fetched_at"),
        F.col("body"),
        F.struct(
            request_record(F.col("request_method"), F.col("request_url"),
                           F.col("request_headers")).alias("request"),
            response_record(F.col("status"), F.col("url"), F.col("headers")).alias("response"),
            F.col("sha256"), F.col("timestamp"),
            F.struct(F.col("web_type")).alias("tag"),
        ).alias("meta"),
    )


def store_rows(captures: DataFrame) -> DataFrame:
    """Rows for the columnar raw store: the body under its day, category and site."""
    return captures.select("sha256", F.col("length"),
                           F.col("fetched_at").alias("modification_time"),
                           "body", "date", "web_type", "sitename")


def meta_rows(captures: DataFrame) -> DataFrame:
    """Rows for the metadata log, without a store time (the sink adds it)."""
    return captures.select("meta.*")
