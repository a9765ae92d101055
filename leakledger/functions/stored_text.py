"""Reading the text of a capture file, be it a detail page or a JSON feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from leakledger.functions.batches import in_pieces
from leakledger.functions.feeds import FEED_RECORD_TYPE, feed_records
from leakledger.functions.html import DETAIL_FIELDS_TYPE, detail_fields

STORED_TEXT_TYPE = T.StructType([
    T.StructField("fields", DETAIL_FIELDS_TYPE),
    T.StructField("records", T.ArrayType(FEED_RECORD_TYPE)),
])


def stored_text(is_feed: bool, text: str | None, *selectors) -> dict:
    """A feed's records, or else the fields of a page (see feed_records and detail_fields)."""
    return {"fields": None if is_feed else detail_fields(text, *selectors),
            "records": feed_records(text) if is_feed else None}


@arrow_udf(STORED_TEXT_TYPE)
def stored_text_udf(texts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """stored_text of each row: is_feed, text, then heading selector, block selector, labels, nested_only.

    One function for both formats, since each function of a task has a Python process of its own.
    """
    return in_pieces(texts, stored_text, STORED_TEXT_TYPE)
