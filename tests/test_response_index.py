"""The response index follows the responses' files and spares reports the bodies."""
import os

from pyspark.sql import functions as F

from leakledger.plans import monitoring, response_index
from leakledger.plans.common import load


def test_index_follows_the_files(spark, small, workdir):
    rows, table = load(spark, small, "responses"), os.path.join(workdir, "responses.parquet")
    index = lambda: response_index.response_index(spark, workdir, os.path.join(workdir, "index"))
    rows.where("status = 200").write.parquet(table)
    first = index()
    assert first.count() == rows.where("status = 200").count()
    assert first.where((F.length("body_hash") != 64) | F.col("body_length").isNull()).count() == 0
    rows.where("status <> 200").write.mode("append").parquet(table)
    assert index().groupBy("url", "status", "body_length").count().exceptAll(
        rows.groupBy("url", "status", F.length("body").cast("long")).count()).count() == 0
    assert index().count() == rows.count()
    rows.limit(5).write.mode("overwrite").parquet(table)
    assert index().count() == 5
    rows.limit(0).write.mode("overwrite").parquet(table)
    assert index().count() == 0


def test_reports_read_no_bodies_twice(spark, small, monkeypatch):
    want = sorted(map(tuple, monitoring.site_status_daily(spark, small).collect()))

    def no_hashing(*args):
        raise AssertionError("bodies were read again")

    monkeypatch.setattr(response_index, "row_fingerprint", no_hashing)
    assert sorted(map(tuple, monitoring.site_status_daily(spark, small).collect())) == want
    assert "body:" not in monitoring.redirect_report(spark, small)._jdf.queryExecution().executedPlan().toString()
