"""Jobs without a SQL statement, checked against straightforward Python over the rows."""

import datetime as dt
import hashlib
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from leakledger.plans import monitoring, notices
from leakledger.plans.common import load
from stored_tables import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _responses(folder):
    df = pd.read_parquet(f"{folder}/responses.parquet")

    def key(row):
        def hdr(h):
            return tuple(sorted((k, tuple(bytes(x) for x in v) if v is not None else None)
                                for k, v in (h or [])))
        return (row.crawl_id, row.web_type, row.sitename, row.kind,
                None if pd.isna(row.page) else int(row.page), row.request_method,
                row.request_url, hdr(row.request_headers), row.status, row.url,
                hdr(row.headers), bytes(row.body), row.fetched_at.value)
    df["rowkey"] = [key(r) for r in df.itertuples()]
    return df


def _ts(x):
    if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT:
        return None
    t = pd.Timestamp(x)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.to_pydatetime()


def test_site_outages(spark, folder):
    df = _responses(folder).drop_duplicates("rowkey")
    want = set()
    for site, g in df.groupby("sitename"):
        g = g.sort_values(["fetched_at", "url", "status"]).reset_index(drop=True)
        i = 0
        while i < len(g):
            if 500 <= g.status[i] <= 599:
                j = i
                while j + 1 < len(g) and 500 <= g.status[j + 1] <= 599:
                    j += 1
                if j > i:
                    rec = _ts(g.fetched_at[j + 1]) if j + 1 < len(g) else None
                    want.add((site, _ts(g.fetched_at[i]), _ts(g.fetched_at[j]), j - i + 1, rec))
                i = j + 1
            else:
                i += 1
    got = {(r.sitename, _ts(r.start), _ts(r.finish), r.failures, _ts(r.recovered_at))
           for r in monitoring.site_outages(spark, folder).collect()}
    assert got == want


def _check_page_changes(spark, folder):
    df = _responses(folder).drop_duplicates("rowkey")
    df = df[(df.status >= 200) & (df.status <= 299)].copy()
    df["b"] = [bytes(b) for b in df.body]
    want = set()
    for url, g in df.groupby("url"):
        g = g.sort_values(["fetched_at", "b"]).reset_index(drop=True)
        for i in range(1, len(g)):
            if g.b[i] != g.b[i - 1]:
                want.add((url, _ts(g.fetched_at[i - 1]), _ts(g.fetched_at[i]),
                          len(g.b[i - 1]), len(g.b[i])))
    got = {(r.url, _ts(r.previous_at), _ts(r.changed_at), r.bytes_before, r.bytes_after)
           for r in monitoring.page_change_events(spark, folder).collect()}
    assert got == want
    return want


def test_page_change_events(spark, folder):
    _check_page_changes(spark, folder)


def test_page_changes_of_visits_at_one_time(spark, small, workdir):
    """Visits moved to the start of their month, so that many share a URL and time."""
    load(spark, small, "responses") \
        .withColumn("fetched_at", F.date_trunc("month", "fetched_at")) \
        .write.parquet(f"{workdir}/responses.parquet")
    changes = _check_page_changes(spark, workdir)
    assert any(before == after for _, before, after, _, _ in changes)


def test_responses_validation(spark, folder):
    df = _responses(folder)
    want = []
    seen = defaultdict(int)
    for r in df.itertuples():
        if r.kind not in ("landing", "listing", "item"):
            reason = "bad_kind"
        elif r.status is None or not 100 <= r.status <= 599:
            reason = "bad_status"
        elif not __import__("re").match(r"^https?://[^/?#]+", r.url or ""):
            reason = "bad_url"
        elif r.kind == "listing" and pd.isna(r.page):
            reason = "no_page"
        else:
            seen[r.rowkey] += 1
            reason = "repeat" if seen[r.rowkey] > 1 else None
        if reason:
            want.append((r.crawl_id, r.url, _ts(r.fetched_at), reason))
    got = [(r.crawl_id, r.url, _ts(r.fetched_at), r.reason)
           for r in monitoring.responses_validation(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _canonical(url):
    if url is None:
        return None
    base, mark, query = url.split("#", 1)[0].partition("?")
    parts = sorted((q.partition("=")[0].encode(), q.partition("=")[2].encode(), q)
                   for q in query.split("&")) if query else []
    return base + (mark if parts else "") + "&".join(q for _, _, q in parts)


def test_body_quantiles(spark, folder):
    df = _responses(folder).drop_duplicates("rowkey")
    for r in monitoring.body_size_quantiles(spark, folder).collect():
        sizes = sorted(len(b) for b in df[df.sitename == r.sitename].body)
        assert r.rows == len(sizes)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(x - q * len(sizes)) for x in ranks) <= max(1, 0.01 * len(sizes))


def _iso(text):
    """ISO text with zero to six fraction digits as a naive UTC datetime, else None."""
    import re
    if not isinstance(text, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?", text)
    if not m:
        return None
    try:
        base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    return base.replace(microsecond=int((m.group(3) or "0").ljust(6, "0")))


def test_flatten_headers(spark, folder):
    df = pd.read_parquet(f"{folder}/responses.parquet")
    want = []
    for r in df.itertuples():
        for name, values in (r.headers if r.headers is not None else []):
            first = bytes(values[0]).decode("utf-8", "replace") \
                if values is not None and len(values) else None
            want.append((r.crawl_id, r.url, _ts(r.fetched_at), name, first,
                         0 if values is None else len(values)))
    got = [(r.crawl_id, r.url, _ts(r.fetched_at), r.name, r.value, r.values)
           for r in monitoring.flatten_headers(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_email_exposure_by_site(spark, folder):
    from test_text import _scan_redact
    files = pd.read_parquet(f"{folder}/raw_files.parquet")
    prof = pd.read_parquet(f"{folder}/site_profiles.parquet")
    html = set(prof[prof.data_type == "html"].sitename)
    import re
    want = defaultdict(lambda: [0, 0, 0])
    for r in files.itertuples():
        m = re.fullmatch(r"data/raw/([^/]+)/([^/]+)/([^/]+)/[^/]{2}/[0-9a-f]{64}", r.path)
        if not m or m.group(3) not in html:
            continue
        _, n = _scan_redact(bytes(r.content).decode("utf-8", "replace"), "markup")
        acc = want[(m.group(3), m.group(1))]
        acc[0] += 1
        acc[1] += n > 0
        acc[2] += n
    got = {(r.sitename, r.date): [r.pages, r.pages_with_email, r.addresses]
           for r in notices.email_exposure_by_site(spark, folder).collect()}
    assert got == dict(want)


def test_parse_error_summary(spark, folder):
    rows = notices.notices_all_sites(spark, folder).select("sitename", "parse_error", "sha256") \
        .toPandas()
    rows["parse_error"] = rows.parse_error.fillna("ok")
    want = {(s, e): (len(g), g.sha256.nunique())
            for (s, e), g in rows.groupby(["sitename", "parse_error"])}
    got = {(r.sitename, r.parse_error): (r.rows, r.files)
           for r in notices.parse_error_summary(spark, folder).collect()}
    assert got == want


def _python_day(text, fmt):
    """The received-date rule in plain Python: yyyyMMdd of a whole real date, else ''."""
    import calendar
    import re
    value = (text or "").strip(" \t\n\x0b\f\r")
    if fmt == "d MMMM yyyy":
        m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", value)
        months = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}
        if not m or m.group(2).lower() not in months:
            return ""
        parts = (int(m.group(3)), months[m.group(2).lower()], int(m.group(1)))
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", value)
        if not m:
            return ""
        parts = tuple(int(g) for g in m.groups())
    try:
        return dt.date(*parts).strftime("%Y%m%d")
    except ValueError:
        return ""


def test_extraction_coverage_daily(spark, folder):
    import re
    from leakledger.functions.html import detail_fields
    from test_text import _scan_redact
    files = pd.read_parquet(f"{folder}/raw_files.parquet")
    prof = pd.read_parquet(f"{folder}/site_profiles.parquet").set_index("sitename")
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in files.itertuples():
        m = re.fullmatch(r"data/raw/([^/]+)/([^/]+)/([^/]+)/[^/]{2}/[0-9a-f]{64}", r.path)
        if not m or m.group(3) not in prof.index or prof.loc[m.group(3)].data_type != "html":
            continue
        p = prof.loc[m.group(3)]
        text, _ = _scan_redact(bytes(r.content).decode("utf-8", "replace"), "markup")
        text = re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ")
        f = detail_fields(text, p.heading_selector, p.block_selector,
                          [p.url_label, p.date_label], False)
        acc = want[(m.group(3), m.group(1))]
        acc[0] += 1
        acc[1] += bool(f["heading_found"])
        acc[2] += bool(f["block_found"])
        acc[3] += bool(f["values"][0]["matched"])
        acc[4] += bool(f["values"][1]["matched"])
        acc[5] += _python_day(f["values"][1]["value"], p.date_format) != ""
    got = {(r.sitename, r.date): [r.pages, r.headings, r.blocks, r.websites,
                                  r.received_dates, r.readable_dates]
           for r in notices.extraction_coverage_daily(spark, folder).collect()}
    assert got == dict(want)


def _feed_rows(text):
    """Feed records by the line rules, written out directly with the json module."""
    import json
    import re

    def bad(_):
        raise ValueError("not JSON")

    fields = ["name", "title", "content", "desc", "url", "date"]

    def value(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    rows = []
    for line in re.split(r"\r\n|\r|\n", text):
        if line.strip(" \t") == "":
            continue
        try:
            parsed = json.loads(line, parse_constant=bad)
        except ValueError:
            rows.append(None)
            continue
        items = parsed if isinstance(parsed, list) else [parsed]
        rows.extend(i if isinstance(i, dict) else None for i in items)
    out = []
    for n, rec in enumerate(rows, start=1):
        if rec is None:
            out.append((n, *([None] * 6), "bad_json"))
        else:
            out.append((n, *[value(rec.get(f)) for f in fields], None))
    return out


def test_json_feed_records(spark, folder):
    import re
    files = pd.read_parquet(f"{folder}/raw_files.parquet")
    prof = pd.read_parquet(f"{folder}/site_profiles.parquet")
    json_sites = set(prof[prof.data_type == "json"].sitename)
    want = []
    for r in files.itertuples():
        m = re.fullmatch(r"data/raw/[^/]+/[^/]+/([^/]+)/[^/]{2}/([0-9a-f]{64})", r.path)
        if not m or m.group(1) not in json_sites:
            continue
        if len(r.content) == 0:
            want.append((m.group(2), m.group(1), 1, *([None] * 6), "empty_body"))
            continue
        text = bytes(r.content).decode("utf-8", "replace")
        want.extend((m.group(2), m.group(1), *row) for row in _feed_rows(text))
    got = [tuple(r) for r in notices.json_feed_records(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_normalize_dates(spark, folder):
    got = notices.normalize_dates(spark, folder).collect()
    prof = pd.read_parquet(f"{folder}/site_profiles.parquet").set_index("sitename")
    files = pd.read_parquet(f"{folder}/raw_files.parquet", columns=["path"])
    parts = files.path.str.split("/")
    fmt_of = {}
    for sha, site in zip(parts.str[-1], parts.str[4]):
        if site in prof.index:
            fmt_of.setdefault(sha, set()).add(prof.loc[site].date_format)
    assert got
    for r in got:
        trimmed = (r.date_text or "").strip(" \t\n\x0b\f\r")
        assert r.date_upload in {_python_day(r.date_text, f) for f in fmt_of[r.sha256]}
        assert r.bad_date == (trimmed != "" and r.date_upload == "")
