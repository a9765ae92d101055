"""Capture identity and the raw store layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A capture file name: the 64 lower-case hex characters of its capture id.
CAPTURE_NAME = r"[0-9a-f]{64}"

# data/raw/<date>/<web_type>/<sitename>/<two characters>/<capture id>
CAPTURE_PATH = r"^data/raw/([^/]+)/([^/]+)/([^/]+)/[^/]{2}/([0-9a-f]{64})$"


def capture_id(fetched_at: Column, url: Column) -> Column:
    """Lower-case hex SHA-256 of the visit second (UTC) followed directly by the URL.

    It names a visit, not content: the same page fetched a second later gets a new id.
    The session time zone must be UTC (leakledger.session.use_utc).
    """
    return F.sha2(F.concat(F.date_format(fetched_at, "yyyy-MM-dd HH:mm:ss"), url), 256)


def visit_timestamp_text(ts: Column) -> Column:
    """ISO text of a visit time, always with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def visit_day_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def raw_path(date: Column, web_type: Column, sitename: Column, sha: Column) -> Column:
    """Where a capture's body lives in the one-file-per-capture store."""
    return F.concat_ws("/", date, web_type, sitename, F.substring(sha, 1, 2), sha)


def path_part(path: Column, group: int) -> Column:
    """Group 1..4 of CAPTURE_PATH (date, web_type, sitename, id); '' if no match."""
    return F.regexp_extract(path, CAPTURE_PATH, group)


def is_capture_path(path: Column) -> Column:
    return path.rlike(CAPTURE_PATH)


def file_name(path: Column) -> Column:
    """The last '/'-separated part of a path."""
    return F.substring_index(path, "/", -1)


def parse_iso_time(text: Column) -> Column:
    """ISO text without zone, zero to six fraction digits, read as UTC; NULL if unreadable."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
