"""Reading JSON feed bodies in line mode: one JSON value per line."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from leakledger.functions.batches import in_pieces
from leakledger.schemas import FEED_FIELDS

_LINE_BREAK = re.compile(r"\r\n|\r|\n")
# JSON may escape a lone UTF-16 surrogate (\ud800); it is not a character, so it is
# replaced by U+FFFD like any other undecodable input.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

FEED_RECORD_TYPE = T.StructType(
    [T.StructField("record_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
    + [T.StructField("parse_error", T.StringType())])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


class _Number(str):
    """A JSON number as it was written, whatever its size or precision."""


# White space, then a sign, a string, a number or a word.
_TOKEN = re.compile(r"""[ \t\n\r]*+(?:([][{}:,])|("[^"\\]*+(?:\\.[^"\\]*+)*+")"""
                    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)|(true|false|null)|\Z)")
_WORDS = {"true": True, "false": False, "null": None}


def parse_nested(text: str):
    """A JSON text of any depth, as json.loads gives it with numbers as written.

    Open arrays and objects are kept in a list instead of on the call stack.
    """
    top, at = [], 0
    # the open containers, the key that waits for its value in each, and what may come next
    opened, keys, wanted = [top], [None], "value"
    while True:
        found = _TOKEN.match(text, at)
        if not found:
            raise ValueError(f"not JSON at {at}")
        at, (sign, string, number, word) = found.end(), found.groups()
        if not (sign or string or number or word):
            if len(opened) == 1 and wanted == "end":
                return top[0]
            raise ValueError("JSON ends early")
        holder = opened[-1]
        if sign in ("]", "}"):
            empty = not holder and wanted == ("value" if sign == "]" else "key")
            if len(opened) == 1 or isinstance(holder, dict) != (sign == "}") or wanted != "end" and not empty:
                raise ValueError(f"not JSON at {at}")
            opened.pop()
            keys.pop()
            wanted = "end"
        elif sign == ",":
            if len(opened) == 1 or wanted != "end":
                raise ValueError(f"not JSON at {at}")
            wanted = "key" if isinstance(holder, dict) else "value"
        elif sign == ":":
            if wanted != ":":
                raise ValueError(f"not JSON at {at}")
            wanted = "value"
        elif wanted == "key" and string:
            keys[-1], wanted = json.loads(string), ":"
        elif wanted == "value":
            value = {} if sign == "{" else [] if sign == "[" else json.loads(string) if string \
                else _Number(number) if number else _WORDS[word]
            if isinstance(holder, dict):
                holder[keys[-1]] = value
            else:
                holder.append(value)
            wanted = "end"
            if sign:
                opened.append(value)
                keys.append(None)
                wanted = "key" if sign == "{" else "value"
        else:
            raise ValueError(f"not JSON at {at}")


def parse_json(text: str):
    """A JSON text with its numbers as written; ValueError if it isn't JSON."""
    try:
        return json.loads(text, parse_constant=_reject_constant, parse_int=_Number, parse_float=_Number)
    except RecursionError:
        return parse_nested(text)


def _compact(value) -> str:
    """value as JSON without white space, whatever its depth."""
    out, todo = [], [(value, False)]
    while todo:
        value, written = todo.pop()
        if written or isinstance(value, _Number):
            out.append(value)
        elif isinstance(value, dict):
            out.append("{")
            todo.append(("}", True))
            for i, (k, v) in reversed(list(enumerate(value.items()))):
                todo += ((v, False), ("," * (i > 0) + json.dumps(k, ensure_ascii=False) + ":", True))
        elif isinstance(value, list):
            out.append("[")
            todo.append(("]", True))
            for i in reversed(range(len(value))):
                todo += ((value[i], False), ("," * (i > 0), True))
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def _field(record: dict, name: str):
    value = record.get(name)
    if value is None:
        return None
    if isinstance(value, _Number) or not isinstance(value, str):
        value = _compact(value)
    return _LONE_SURROGATE.sub("\ufffd", value)


def feed_records(text: str | None) -> list[dict]:
    """The records of one feed body, numbered from 1, with error rows in place.

    Lines end at LF, CR LF or CR; blank lines are skipped. An object is one record, an
    array one record per element; anything unparseable, and any non-object value or
    element, is one row with NULL fields and parse_error 'bad_json'.
    """
    out = []

    def emit(record):
        row = {"record_no": len(out) + 1, "parse_error": None}
        if record is None:
            row.update({f: None for f in FEED_FIELDS})
            row["parse_error"] = "bad_json"
        else:
            row.update({f: _field(record, f) for f in FEED_FIELDS})
        out.append(row)

    for line in _LINE_BREAK.split(text or ""):
        if not line.strip(" \t"):
            continue
        try:
            value = parse_json(line)
        except ValueError:
            emit(None)
            continue
        if isinstance(value, dict):
            emit(value)
        elif isinstance(value, list):
            for element in value:
                emit(element if isinstance(element, dict) else None)
        else:
            emit(None)
    return out


@arrow_udf(T.ArrayType(FEED_RECORD_TYPE))
def feed_records_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_pieces(((t,) for t in texts), feed_records, T.ArrayType(FEED_RECORD_TYPE))
