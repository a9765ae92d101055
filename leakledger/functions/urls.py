"""URL handling: authority, host, canonical form and relative-reference resolution."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from leakledger.functions.text import ascii_lower

# The authority: after the scheme's '//' up to the first '/', '?' or '#'.
AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def url_authority(url: Column) -> Column:
    """The whole authority, case, port and user info kept; '' without a '//' authority."""
    return F.regexp_extract(url, AUTHORITY, 1)


def url_host(url: Column) -> Column:
    """The authority lower-cased (ASCII) without user info and port."""
    authority = url_authority(url)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    without_port = F.regexp_replace(without_user, r":[^:\]]*$", "")
    return ascii_lower(without_port)


def website_host(url: Column) -> Column:
    """Host of a company website as victims are matched on it.

    The text after '//' up to '/', '?', '#' or ':', lower-cased, without a leading 'www.'.
    """
    host = F.lower(F.regexp_extract(url, r"//([^/?#:]*)", 1))
    return F.regexp_replace(host, r"^www\.", "")


def canonical_url(url: Column) -> Column:
    """The fragment removed and query parameters sorted by name, then value.

    Parameters are the '&'-separated parts of the query; name is the text before the
    first '=', value the rest. Comparison is by UTF-8 bytes (Spark's binary collation).
    An empty query drops its '?'. Case and percent-encoding are left alone. Idempotent.
    """
    no_fragment = F.substring_index(url, "#", 1)
    base = F.substring_index(no_fragment, "?", 1)
    query = F.when(F.instr(no_fragment, "?") > 0,
                   F.substring(no_fragment, F.instr(no_fragment, "?") + 1,
                               F.length(no_fragment)))
    parts = F.transform(
        F.split(query, "&"),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("n"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p)))
            .otherwise(F.lit("")).alias("v"),
            p.alias("raw")),
    )
    joined = F.array_join(F.transform(F.array_sort(parts), lambda s: s["raw"]), "&")
    return F.when(url.isNotNull(), F.concat(
        base, F.when(query.isNull() | (query == ""), F.lit(""))
        .otherwise(F.concat(F.lit("?"), joined))))


def resolve_reference(base: str | None, ref: str | None) -> str | None:
    """RFC 3986 resolution of ref against base, as a browser or crawler does.

    An empty reference is the base without its fragment. A reference with a malformed host
    is kept as it is written, with the base's scheme if it has none.
    """
    if ref is None or not base:
        return ref
    if not ref:
        return base.partition("#")[0]
    try:
        return urljoin(base, ref)
    except ValueError:
        return base.partition(":")[0] + ":" + ref if ref.startswith("//") else ref


@pandas_udf(T.StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Vectorised over an Arrow batch: resolve each reference against its base URL."""
    return pd.Series([resolve_reference(b, r) for b, r in zip(base, ref)], dtype=object)
