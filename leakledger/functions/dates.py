"""Announcement dates: from the site's own text form to an eight-digit day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leakledger.functions.companies import trimmed


def normalize_date(text: Column, fmt: Column | str = "d MMMM yyyy") -> Column:
    """yyyyMMdd of the trimmed text read as a real date in `fmt`; '' when it is not.

    Month names are matched in any case; a day of one or two digits is accepted by
    'd'. Impossible dates such as 31 February and trailing characters give ''.
    """
    value = trimmed(text)
    # the parser alone would also take a signed year and a day of three digits
    value = F.when(~value.rlike(r"\+|^[0-9]{3,}\s*\p{L}"), value)
    if isinstance(fmt, str):
        parsed = F.try_to_date(value, fmt)
    else:
        # Profiles use a handful of formats: literal branches keep one parser per format
        # instead of building one per row.
        parsed = (F.when(fmt == "d MMMM yyyy", F.try_to_date(value, "d MMMM yyyy"))
                  .when(fmt == "yyyy-MM-dd", F.try_to_date(value, "yyyy-MM-dd"))
                  .otherwise(F.call_function("try_to_date", value, fmt)))
    return F.coalesce(F.date_format(parsed, "yyyyMMdd"), F.lit(""))


def is_bad_date(text: Column, date_upload: Column) -> Column:
    """A date text that is present but gives no day."""
    return (F.coalesce(trimmed(text), F.lit("")) != "") & (date_upload == "")
