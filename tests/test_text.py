from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from leakledger.functions.text import (collapse_whitespace, count_emails, redact_emails,
                                       email_pattern)
import regex

REDACTION_CASES = [
    # (input, token mode, markup mode); addresses are made up for the test
    ("mail a.b@x.example.com now", "mail   now", "mail   now"),
    ("see a@example.com.", "see  .", "see  ."),
    ("root@localhost", "root@localhost", "root@localhost"),
    ("<p>bob@example.com</p> <p>ok</p>", "  <p>ok</p>", "<p> </p> <p>ok</p>"),
    ('<img src="logo@2x.png"> x', "<img   x", '<img src=" "> x'),
]


def test_redaction_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in REDACTION_CASES], "v string")
    rows = df.select(redact_emails(F.col("v"), "token").alias("t"),
                     redact_emails(F.col("v"), "markup").alias("m"),
                     count_emails(F.col("v"), "markup").alias("n")).collect()
    for (src, token, markup), row in zip(REDACTION_CASES, rows):
        assert row.t == token, src
        assert row.m == markup, src
    assert [r.n for r in rows] == [1, 1, 0, 1, 1]


def test_redaction_then_whitespace_matches_fixture(spark):
    cases = [("mail a.b@x.example.com now", "mail now"), ("a\n\t b", "a b"),
             ("<img src=\"logo@2x.png\"> x", "<img x")]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    out = [r[0] for r in df.select(collapse_whitespace(redact_emails(F.col("v"), "token"))).collect()]
    assert out == [c[1] for c in cases]


def test_whitespace_keeps_unicode_spaces(spark):
    df = spark.createDataFrame([(" a   b\x0b\x0cc\r\n",)], "v string")
    assert df.select(collapse_whitespace(F.col("v"))).first()[0] == "a   b c"


def test_email_rule_does_not_start_inside_a_run(spark):
    # x..a@b.com: the run "x." is not an address start, so only a@b.com goes
    df = spark.createDataFrame([("x..a@b.com",), ("xa.@b.com",), ("a.b.c@d.e.f",)], "v string")
    out = [r[0] for r in df.select(redact_emails(F.col("v"), "token")).collect()]
    assert out == ["x.. ", "xa.@b.com", " "]


def _python_redact(text, mode):
    return regex.sub(email_pattern(mode), " ", text)


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="ab.@ \n<>\"'x", max_size=40))
def test_redaction_idempotent_and_agrees_with_python(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    once = df.select(redact_emails(F.col("v"), "markup").alias("r")).first().r
    twice = spark.createDataFrame([(once,)], "v string") \
        .select(redact_emails(F.col("v"), "markup")).first()[0]
    assert once == twice
    assert once == _python_redact(text, "markup")
    collapsed = spark.createDataFrame([(text,)], "v string") \
        .select(collapse_whitespace(collapse_whitespace(F.col("v"))).alias("a"),
                collapse_whitespace(F.col("v")).alias("b")).first()
    assert collapsed.a == collapsed.b


def _scan_redact(text, mode):
    """Address redaction by a plain left-to-right scan of the rule, without regexes."""
    stop = set(".@ \t\n\x0b\f\r") | (set("<>\"'") if mode == "markup" else set())

    def is_c(ch):
        return ch not in stop

    n = len(text)

    def run(k):
        while k < n and is_c(text[k]):
            k += 1
        return k

    def dotted(k):
        groups = 0
        while k < n and text[k] == ".":
            after = run(k + 1)
            if after == k + 1:
                break
            k, groups = after, groups + 1
        return k, groups

    def address_end(i):
        k = run(i)
        if k == i:
            return None
        k, _ = dotted(k)
        if k >= n or text[k] != "@":
            return None
        start = k + 1
        k = run(start)
        if k == start:
            return None
        k, groups = dotted(k)
        return k if groups >= 1 else None

    out, count, i = [], 0, 0
    while i < n:
        after_c = i >= 1 and is_c(text[i - 1])
        after_c_dot = i >= 2 and text[i - 1] == "." and is_c(text[i - 2])
        end = None if (after_c or after_c_dot) else address_end(i)
        if end is not None:
            out.append(" ")
            count += 1
            i = end
        else:
            out.append(text[i])
            i += 1
    return "".join(out), count


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab.@ \t\n<>\"'xé", max_size=48), st.sampled_from(["markup", "token"]))
def test_redaction_matches_a_plain_scan(spark, text, mode):
    want_text, want_count = _scan_redact(text, mode)
    got = spark.createDataFrame([(text,)], "v string").select(
        redact_emails(F.col("v"), mode).alias("t"), count_emails(F.col("v"), mode).alias("n")).first()
    assert (got.t, got.n) == (want_text, want_count)


def test_plain_scan_examples():
    # addresses are made up for the test
    assert _scan_redact("mail a.b@c.d now", "markup") == ("mail   now", 1)
    assert _scan_redact("root@localhost", "markup") == ("root@localhost", 0)
    assert _scan_redact("<a>x@y.z</a>", "markup") == ("<a> </a>", 1)
    assert _scan_redact("<a>x@y.z</a>", "token") == (" ", 1)


def test_ascii_lower_and_host(spark):
    from leakledger.functions.text import ascii_lower
    from leakledger.functions.urls import url_host
    # made-up URLs: user info, port, IPv6 literal and a non-ASCII host
    df = spark.createDataFrame([("http://User:Pw@WWW.Ex.COM:8080/p",), ("HTTP://[::1]:80/x",),
                                ("http://ÄBC.Example/",), ("no-authority",)], "u string")
    out = [tuple(r) for r in df.select(url_host(F.col("u")), ascii_lower(F.col("u"))).collect()]
    assert [o[0] for o in out] == ["www.ex.com", "[::1]", "Äbc.example", ""]
    assert out[2][1] == "http://Äbc.example/"


def test_redaction_of_null_and_text_without_at(spark):
    df = spark.createDataFrame([(None,), ("no address here",)], "v string")
    out = [tuple(r) for r in df.select(redact_emails(F.col("v")), count_emails(F.col("v"))).collect()]
    assert out == [(None, None), ("no address here", 0)]
