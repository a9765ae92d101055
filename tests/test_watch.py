"""Watchlist, delistings, retries, provenance and repaired dates against plain Python."""

import datetime as dt
import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leakledger.functions.companies import match_form_text
from leakledger.functions.urls import resolve_reference
from leakledger.plans import chain, notices, watch
from leakledger.plans.captures import captures_batch_ingest
from leakledger.plans.common import load
from leakledger.schemas import NOTICE_COLUMNS
from leakledger.streaming import notices_stream_job
from stored_tables import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _time(text):
    try:
        return dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def test_match_form():
    assert match_form_text("Élan  Co., S.r.l.") == "elan"
    assert match_form_text("GmbH") == "gmbh"
    assert match_form_text("Acme/Sons 株式会社") == "acmesons"
    assert match_form_text(None) == match_form_text(" -- ") == ""


def _one_slip(a, b):
    """One inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_screen_finds_slips(spark):
    # names made up for the test
    names = ["Northwind Traders Ltd", "Northwind Tradrs", "Nortwind  Traders", "Northwind Tradrrs",
             "northwind traderss", "Norhtwind Traders", "Kestrel", "Kestral", "Zoë Bakery", "Zoe Bakery",
             "x" * 3000, "x" * 2999, None, "", "?!", "aaaaaaaa", "aaaaaaa", "Northwind Traders"]
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [(f"site{i % 2}", n, noon + dt.timedelta(hours=i)) for i, n in enumerate(names)]
    seen = spark.createDataFrame(rows, "sitename string, company string, modification_time timestamp")
    watched = spark.createDataFrame([(n,) for n in names], "company string")
    found = defaultdict(list)
    for site, name, at in rows:
        if match_form_text(name):
            found[site, match_form_text(name)].append(at)
    want = set()
    for w in {match_form_text(n) for n in names} - {""}:
        for (site, form), times in found.items():
            slip = min(len(w), len(form)) >= 8 and _one_slip(w, form)
            if w == form or slip:
                want.add((w, site, form, int(slip), len(times), min(times)))
    got = watch.screen(seen, watched).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_watchlist_screening(spark, folder):
    watched = {match_form_text(r.company) for r in load(spark, folder, "notice_archive").collect()} - {""}
    seen = Counter((r.sitename, match_form_text(r.company))
                   for r in notices.notices_all_sites(spark, folder).collect())
    want = {(w, site, form, int(w != form), n) for (site, form), n in seen.items() if form
            for w in watched if w == form or min(len(w), len(form)) >= 8 and _one_slip(w, form)}
    assert {tuple(r)[:5] for r in watch.watchlist_screening(spark, folder).collect()} == want


def test_notice_provenance(spark, folder):
    log = defaultdict(list)
    last = dt.datetime.max
    for r in load(spark, folder, "capture_log").collect():
        log[r.sha256].append((_time(r.timestamp_store) or last, _time(r.timestamp) or last,
                              r.response.url, r.request.url, r.response.status_code))
    got = notices.notice_provenance(spark, folder).collect()
    assert Counter(r.sha256 for r in got) == \
        Counter(r.sha256 for r in notices.notices_all_sites(spark, folder).collect())
    for r in got:
        assert r.path.endswith(r.sha256) and r.log_rows == len(log[r.sha256])
        if not r.log_rows:
            assert r.visited_at is r.response_url is r.id_valid is None
            continue
        _, at, url, request_url, status = min(log[r.sha256])
        assert (r.visited_at, r.response_url, r.request_url, r.status_code) == \
            (at, url, request_url, status)
        assert r.id_valid == (hashlib.sha256(f"{at:%Y-%m-%d %H:%M:%S}{url}".encode()).hexdigest()
                              == r.sha256)


def _real_day(text):
    try:
        return len(text) == 8 and text.isascii() and text.isdigit() and bool(
            dt.datetime.strptime(text, "%Y%m%d"))
    except (TypeError, ValueError):
        return False


def test_captures_to_stored_notices(spark, folder, workdir):
    got = chain.capture_to_notice_store(spark, folder, workdir, "2024-04-01T00:00:00")
    assert _rows(got.select(*NOTICE_COLUMNS)) == _rows(notices_stream_job(spark, folder))
    assert dict(got.dtypes)["date"] == "string"
    logged = spark.read.parquet(f"{workdir}/capture_log")
    assert {r.timestamp_store for r in logged.select("timestamp_store").distinct().collect()} \
        == {"2024-04-01T00:00:00.000000"}
    assert got.join(logged, "sha256", "left_anti").count() == 0
    with pytest.raises(Exception, match="exist"):
        chain.capture_to_notice_store(spark, folder, workdir, "2024-04-01T00:00:00")


def test_file_tree_notices(spark, workdir):
    source = data_dir("sf0.001")
    renamed = {}
    for r in load(spark, source, "raw_files").collect():
        path = r.path.replace("/Varnox/", "/Var nöx [a]/")  # a name made up for the test
        full = os.path.join(workdir, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as out:
            out.write(r.content)
        renamed[path.rsplit("/", 1)[-1]] = path.split("/")[2:5]
    profiles = load(spark, source, "site_profiles") \
        .withColumn("sitename", F.replace("sitename", F.lit("Varnox"), F.lit("Var nöx [a]")))
    want = Counter()
    for r in notices.notices_all_sites(spark, source).collect():
        day, category, site = renamed[r.sha256]
        want[(day, category, r.sha256, site, *tuple(r)[2:])] += 1
    assert _rows(chain.file_tree_notices(spark, workdir, profiles)) == want
    day = next(iter(want))[0]
    for part in ({"date": day}, {"sitename": "Var nöx [a]"}, {"date": day, "web_type": "nothing"}):
        at = {"date": 0, "web_type": 1, "sitename": 3}
        assert _rows(chain.file_tree_notices(spark, workdir, profiles, **part)) == Counter(
            {x: n for x, n in want.items() if all(x[at[k]] == v for k, v in part.items())})


def test_references_that_cannot_be_parsed_are_kept():
    assert resolve_reference("http://a.example/x?q#top", "") == "http://a.example/x?q"
    assert resolve_reference("http://a.example/x", "//[bad/y") == "http://[bad/y"
    assert resolve_reference("http://a.example/x", "http://[bad/y") == "http://[bad/y"
