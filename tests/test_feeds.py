import json

from pyspark.sql import functions as F

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leakledger.functions.batches import PIECE_ROWS
from leakledger.functions.feeds import feed_records, feed_records_udf, parse_json, parse_nested
from leakledger.operators.notices import json_notices
from leakledger.plans import notices

# Made-up feed records in JSON Lines form.
FEED_LINES = [
    {"name": "Acme\nLtd", "desc": "Tool maker", "url": "[[!;;;;http://a.example.com/f]get]"},
    {"title": "Globex", "content": "One\r\ntwo", "date": "2023-12-07"},
    {"name": "Initech", "content": "", "desc": "unused"},
    {},
]
EXPECTED = [
    ("AcmeLtd", "", "Tool maker", "http://a.example.com/f]get]", ""),
    ("", "Globex", "One\rtwo", "", "2023-12-07"),
    ("Initech", "", "", "", ""),
    ("", "", "", "", ""),
]


def _notices(spark, bodies):
    df = spark.createDataFrame([(f"{i:064x}", "S", len(b.encode()), b) for i, b in enumerate(bodies)],
                               "sha256 string, sitename string, length long, value string")
    return json_notices(df).orderBy("sha256").collect()


def test_json_lines_and_one_line_array(spark):
    lines = "\n".join(json.dumps(r) for r in FEED_LINES)
    array = json.dumps(FEED_LINES)
    for body in (lines, array):
        rows = _notices(spark, [body])
        got = [(r.company, r.title, r.contents, r.contents_url, r.date_upload) for r in rows]
        assert got == EXPECTED
        assert all(r.company_url == "" and r.parse_error is None for r in rows)


def test_error_rows(spark):
    rows = _notices(spark, ["[]", "{bad", ""])
    assert [(r.sha256[-1], r.parse_error) for r in rows] == [("1", "bad_json"), ("2", "empty_body")]
    assert rows[0].company == "" and rows[0].contents == ""


def test_record_rules():
    recs = feed_records('{"name": 5, "title": {"a": [1, 2]}}\r\n\r\n[{"name": "x"}, 3]\r{"date": null}\n  \n')
    assert [r["record_no"] for r in recs] == [1, 2, 3, 4]
    assert recs[0]["name"] == "5" and recs[0]["title"] == '{"a":[1,2]}'
    assert recs[1]["name"] == "x"
    assert recs[2]["parse_error"] == "bad_json"
    assert recs[3]["date"] is None and recs[3]["parse_error"] is None
    assert feed_records("[1, NaN]")[0]["parse_error"] == "bad_json"


def test_escaped_lone_surrogate_becomes_replacement_character(spark):
    # made-up feed line whose name escapes half of a surrogate pair
    body = '{"name": "a\\ud800b", "title": ["\\udc00"], "desc": "\\ud83d\\ude00"}'
    recs = feed_records(body)
    assert recs[0]["name"] == "a�b" and recs[0]["title"] == '["�"]'
    assert recs[0]["desc"] == "\U0001F600"
    rows = _notices(spark, [body])
    assert rows[0].company == "a�b" and rows[0].contents == "\U0001F600"


def test_numbers_keep_their_text():
    # made-up numbers beyond what a double or a parser's digit limit holds
    long = "7" * 5000
    got = feed_records('{"name":' + long + ',"title":1e400,"desc":{"a":[1.50,true,null,"x"]}}')
    assert [(r["name"], r["title"], r["desc"], r["parse_error"]) for r in got] == \
        [(long, "1e400", '{"a":[1.50,true,null,"x"]}', None)]


@pytest.mark.parametrize("depth", [900, 2_000, 20_000, 200_000])
def test_values_of_any_depth_are_kept(depth):
    # made-up feed lines nested far beyond what any real feed holds
    for opening, closing in (("[", "]"), ('{"a":', "}")):
        value = opening * depth + '"x"' + closing * depth
        got = feed_records('{"name": ' + value.replace(":", ": ") + ', "title": "t"}\n{"name": ' + value + "\n{}")
        assert [r["parse_error"] for r in got] == [None, "bad_json", None]
        assert got[0]["name"] == value and got[0]["title"] == "t"


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=3), inner, max_size=4))


@settings(max_examples=400, deadline=None)
@given(JSON_VALUES, st.integers(0, 200), st.sampled_from(["", ",", "]", "}", "{", '"', ":", " ", "1", "\\", "nul", "\x01"]),
       st.booleans())
def test_both_readers_agree(value, at, cut_in, pretty):
    """Valid texts and texts with one sign too many or too few give the same value or error."""
    text = json.dumps(value, indent=2 if pretty else None)
    for case in (text, text[:at] + cut_in + text[at:], text[:at] + text[at + 1:]):
        results = []
        for read in (parse_json, parse_nested):
            try:
                results.append(repr(read(case)))
            except ValueError:
                results.append("error")
        assert results[0] == results[1], case


def test_deep_feeds_do_not_stop_the_notice_job(spark, workdir):
    # made-up store of one site whose feed nests its records' contents
    deep = lambda n: json.dumps({"name": f"Company {n}"})[:-1] + ', "content": ' + "[" * n + "]" * n + "}"
    depths = [3, 2_000, 20_000]
    rows = [(f"data/raw/20240101/ransomware/Deep/{n % 90 + 10}/{n:064x}", None, 1, deep(n).encode()) for n in depths]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary") \
        .write.parquet(f"{workdir}/raw_files.parquet")
    spark.createDataFrame([("Deep", "ransomware", "json", "h1", "p", "u", "d", "yyyy-MM-dd")],
                          "sitename string, web_type string, data_type string, heading_selector string, "
                          "block_selector string, url_label string, date_label string, date_format string") \
        .write.parquet(f"{workdir}/site_profiles.parquet")
    got = {r["company"]: (len(r["contents"]), r["parse_error"])
           for r in notices.notices_all_sites(spark, workdir).collect()}
    assert got == {f"Company {n}": (2 * n, None) for n in depths}


def test_a_large_batch_of_feeds_is_read_in_small_pieces():
    texts = pa.array(['{"name": "Acme %d"}' % i for i in range(1000)] + [None])
    pieces = list(feed_records_udf.func(iter([texts])))
    assert max(map(len, pieces)) <= PIECE_ROWS
    records = [r for piece in pieces for r in piece.to_pylist()]
    assert [r[0]["name"] for r in records[:-1]] == [f"Acme {i}" for i in range(1000)]
    assert records[-1] == []
