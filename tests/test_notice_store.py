"""Refreshing stored notices: what is read again, what stays and what goes."""
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leakledger.functions.batches import PIECE_ROWS
from leakledger.functions.stored_text import stored_text_udf
from leakledger.plans import notice_store, notices
from leakledger.plans.common import load
from leakledger.schemas import NOTICE_COLUMNS
from leakledger.sources import parts
from stored_tables import data_dir


def rows(df, *columns):
    return sorted(tuple(map(str, r)) for r in df.select(*NOTICE_COLUMNS, *columns).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_refresh_reads_only_what_changed(spark, folder, workdir):
    files, profiles = load(spark, folder, "raw_files"), load(spark, folder, "site_profiles")
    want = rows(notices.notices_all_sites(spark, folder))
    paths = sorted(r[0] for r in files.select("path").collect())
    gone, cut, late = paths[0::7], paths[1::7], paths[2::7]
    before = files.where(~F.col("path").isin(late)).withColumn(
        "content", F.when(F.col("path").isin(cut), F.substring("content", 1, 50)).otherwise(F.col("content"))) \
        .withColumn("length", F.length("content").cast("long"))
    notice_store.refresh_notice_store(spark, workdir, before, profiles)
    after = files.where(~F.col("path").isin(gone))
    got = notice_store.refresh_notice_store(spark, workdir, after, profiles)
    shortened = {r[0] for r in files.where(F.col("path").isin(cut) & (F.length("content") > 50)).select("path").collect()}
    second = {r[0] for r in got.where("run = 2").select("path").distinct().collect()}
    first = {r[0] for r in got.where("run = 1").select("path").distinct().collect()}
    assert second <= shortened | set(late) and not first & (shortened | set(late)) and not (first | second) & set(gone)
    assert rows(notice_store.refresh_notice_store(spark, workdir, files, profiles)) == want
    writes = sorted(os.listdir(workdir))
    again = notice_store.refresh_notice_store(spark, workdir, files, profiles)
    assert sorted(os.listdir(workdir)) == writes and rows(again) == want
    assert again.agg(F.max("run")).first()[0] == 3


def test_a_changed_profile_reads_its_site_again(spark, small, workdir):
    files, profiles = load(spark, small, "raw_files"), load(spark, small, "site_profiles")
    notice_store.refresh_notice_store(spark, workdir, files, profiles)
    site = profiles.where("data_type = 'html'").first()["sitename"]
    other = profiles.withColumn("heading_selector", F.when(F.col("sitename") == site, "h7")
                                .otherwise(F.col("heading_selector")))
    got = notice_store.refresh_notice_store(spark, workdir, files, other)
    assert {r[0] for r in got.where("run = 2").select("sitename").distinct().collect()} == {site}
    assert got.where((F.col("sitename") == site) & (F.col("company") != "")).count() == 0
    none = notice_store.refresh_notice_store(spark, workdir, files, profiles.limit(0))
    assert none.count() == 0
    assert notice_store.refresh_notice_store(spark, workdir, files.limit(0), profiles).count() == 0


def test_parts_are_replaced_alone(spark, workdir):
    table = lambda *r: spark.createDataFrame(r, "name string, n int").withColumn("part", parts.part_name(F.col("name")))
    read = lambda *p: sorted(map(tuple, parts.read_parts(
        spark, workdir, spark.createDataFrame([], "name string, n int").schema, list(p) or None).collect()))
    assert read() == []
    parts.replace_parts(table(("a", 1), ("b", 1), ("c/ d", 1)), workdir, ["a", "b"], {"run": 1})
    parts.replace_parts(table(("a", 2), ("a", 3)), workdir, ["a", "b"])
    assert read() == [("a", 2), ("a", 3), ("c/ d", 1)] and read("b") == [] and read("a") == [("a", 2), ("a", 3)]


def test_pages_and_feeds_share_a_python_process(spark, small):
    plan = notices.notices_all_sites(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_table_never_written_is_empty_without_python(spark, workdir):
    none = parts.read_parts(spark, workdir, notice_store.STORED)
    assert none.schema == notice_store.STORED
    assert "RDD" not in none._jdf.queryExecution().optimizedPlan().toString()
    assert none.collect() == []


def test_a_large_batch_of_both_formats_is_read_in_small_pieces():
    feed = [i % 3 == 0 for i in range(1000)]
    texts = [f'{{"name": "Acme {i}"}}' if f else f"<h1>Acme {i}</h1>" for i, f in enumerate(feed)]
    same = lambda x: pa.array([x] * len(texts))
    batch = (pa.array(feed), pa.array(texts), same("h1"), same("div"), same(["Website"]), same(False))
    pieces = list(stored_text_udf.func(iter([batch])))
    assert max(map(len, pieces)) <= PIECE_ROWS
    got = [r for piece in pieces for r in piece.to_pylist()]
    assert [r["records"][0]["name"] if f else r["fields"]["company"] for r, f in zip(got, feed)] \
        == [f"Acme {i}" for i in range(1000)]
    assert all((r["fields"] is None) == f and (r["records"] is None) != f for r, f in zip(got, feed))
