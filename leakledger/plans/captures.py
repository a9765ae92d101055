"""Batch capture building: responses -> raw store bodies + metadata log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.operators.captures import (CAPTURE_COLUMNS, build_captures, is_capture, meta_rows,
                                           store_rows)
from leakledger.plans.common import load, row_fingerprint
from leakledger.plans.notices import stamp
from leakledger.session import materialize
from leakledger.sources.sinks import append_capture_meta, write_raw_store


def distinct_captures(responses: DataFrame) -> DataFrame:
    """Capture rows of successful item responses, exact repeated rows once."""
    items = responses.where(is_capture(responses))
    keyed = items.withColumn("_row", row_fingerprint(items)).dropDuplicates(["_row"])
    return build_captures(keyed.drop("_row"))


def captures_batch_ingest(spark: SparkSession, folder: str, store_target: str | None = None,
                          meta_target: str | None = None, stored_at=None) -> DataFrame:
    """Capture records of every distinct successful item response.

    With targets: bodies are appended to the raw store (partitioned by date, web_type
    and sitename) first, then the metadata documents to the log with one store time.
    Both writes only append, and both read the captures that were built once before.
    Returns the flat capture columns.
    """
    captures = distinct_captures(load(spark, folder, "responses"))
    if store_target is not None or meta_target is not None:
        captures = materialize(captures, "captures")
    if store_target is not None:
        write_raw_store(store_rows(captures), store_target)
    if meta_target is not None:
        append_capture_meta(meta_rows(captures), meta_target, stamp(stored_at))
    return captures.select(*CAPTURE_COLUMNS)
