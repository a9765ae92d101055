"""Company names as victims are matched across sites and runs."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from leakledger.functions.batches import in_pieces


def company_key_text(name: str | None) -> str | None:
    """NFKC, case folding, white-space runs made one space, ends trimmed."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@arrow_udf(T.StringType())
def _company_key_udf(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_pieces(((n,) for n in names), company_key_text, T.StringType())


def company_key(company: Column) -> Column:
    """Match key of a company name; case and repeated spaces do not matter.

    Non-deterministic in the planner's eyes only, so that filtering on the key does not
    make Spark run the Python function a second time.
    """
    return _company_key_udf.asNondeterministic()(company)


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space (space, tab, LF, VT, FF, CR)."""
    return F.regexp_replace(text, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


#: Legal forms that don't tell organisations apart, as last words of a name.
LEGAL_FORMS = frozenset(
    "ag as bv co gmbh inc kft llc ltd oo oy pty sa sp srl z 株式会社".split())


def match_form_text(name: str | None) -> str:
    """A company name as it is screened: no case, accents, punctuation or legal form.

    NFKD and case folding; marks, '.' and '/' vanish; everything else but letters and
    numbers separates words; legal forms at the end go while another word remains.
    """
    def kept(c: str) -> str:
        kind = unicodedata.category(c)[0]
        return c if kind in "LN" else "" if kind == "M" or c in "./" else " "

    words = "".join(map(kept, unicodedata.normalize("NFKD", name or "").casefold())).split()
    while len(words) > 1 and words[-1] in LEGAL_FORMS:
        words.pop()
    return " ".join(words)


@pandas_udf(T.StringType())
def match_form(names: pd.Series) -> pd.Series:
    return pd.Series([match_form_text(n) for n in names], dtype=object)


_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def slip_keys_text(text: str) -> list[int]:
    """Hashes of a text and of the text without each one of its characters.

    Two texts that differ by one inserted, deleted or replaced character share a hash, so an
    equi-join on the hashes finds them all. Prefix and suffix hashes make it linear in the
    text's length.
    """
    before = [0]
    for c in text:
        before.append((before[-1] * _BASE + ord(c)) % _PRIME)
    keys, after, power = {before[-1]}, 0, 1
    for i in range(len(text) - 1, -1, -1):
        keys.add((before[i] * power + after) % _PRIME)
        after = (ord(text[i]) * power + after) % _PRIME
        power = power * _BASE % _PRIME
    return sorted(keys)


@pandas_udf(T.ArrayType(T.LongType()))
def slip_keys(texts: pd.Series) -> pd.Series:
    return pd.Series([slip_keys_text(t) for t in texts], dtype=object)
