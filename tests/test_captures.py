from datetime import datetime, timezone

from pyspark.sql import functions as F

from leakledger.operators.captures import build_captures
from leakledger.schemas import RESPONSES
from leakledger.functions.urls import url_authority, canonical_url


def _response(**kw):
    row = dict(crawl_id="c1", web_type="ransomware", sitename="beta", kind="item", page=1,
               request_method="GET", request_url="http://b.example.com/company/1",
               request_headers={"Accept": [b"*/*"]}, status=200,
               url="http://b.example.com/company/1",
               headers={"Set-Cookie": [b"a=1", b"b=2"], "X-Empty": [], "X-Bad": [b"\xffok"]},
               body=b"<html></html>",
               fetched_at=datetime(2023, 12, 7, 9, 30, 15, 123456, tzinfo=timezone.utc))
    row.update(kw)
    return row


def test_capture_record(spark):
    df = spark.createDataFrame([_response(), _response(status=404), _response(kind="listing")],
                               RESPONSES)
    rows = build_captures(df).collect()
    assert len(rows) == 1
    c = rows[0]
    assert c.sha256 == "20493179ce64c2098f2476e6e1866587c0b6b70e601943fc86f95d26c602356a"
    assert c.meta.timestamp == "2023-12-07T09:30:15.123456"
    assert c.date == "20231207" and c.domain == "b.example.com"
    assert c.raw_path == f"20231207/ransomware/beta/20/{c.sha256}"
    assert c.meta.response.header == {"Set-Cookie": "a=1", "X-Empty": None, "X-Bad": "�ok"}
    assert c.meta.tag.web_type == "ransomware" and c.length == 13


def test_same_second_same_id(spark):
    later = datetime(2023, 12, 7, 9, 30, 16, tzinfo=timezone.utc)
    df = spark.createDataFrame([_response(body=b"x"), _response(body=b"y"),
                                _response(fetched_at=later)], RESPONSES)
    ids = [r.sha256 for r in build_captures(df).collect()]
    assert ids[0] == ids[1] != ids[2]


def test_authority_and_canonical(spark):
    urls = ["http://u:p@A.example.com:8080/x", "no-authority", "https://h/x?b=2&a=1#top",
            "https://h/x?a=1&b=2", "https://h/x?#f", "https://h/x?a=2&a=1&b"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select(url_authority(F.col("u")).alias("a"), canonical_url(F.col("u")).alias("c"),
                     canonical_url(canonical_url(F.col("u"))).alias("cc")).collect()
    assert [r.a for r in rows][:2] == ["u:p@A.example.com:8080", ""]
    assert [r.c for r in rows][2:] == ["https://h/x?a=1&b=2", "https://h/x?a=1&b=2", "https://h/x",
                                       "https://h/x?a=1&a=2&b"]
    assert all(r.c == r.cc for r in rows)
