import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leakledger.functions.batches import PIECE_ROWS
from leakledger.functions.html import (detail_fields, detail_fields_udf, direct_texts, link_targets,
                                       parse_html, node_text)
from leakledger.operators.notices import html_notices

HEADING = "div.page-h1 span"
BLOCK = "div.page-list-right"
LABELS = ["website", "Date the files were received"]

# A made-up detail page in the layout leak sites use.
PAGE = ('<div class="page-h1"><span>Acme &amp; Sons</span></div>'
        '<div class="page-list-right"><div>'
        '<p>Tool maker. Write to info@acme.example today.</p>'
        '<p><strong>Date the files were received:</strong> 7 December 2023</p>'
        '<p><strong>website:</strong> <a href="#">https://acme.example</a></p>'
        '</div></div>')


def _values(markup, labels=LABELS, nested_only=False):
    got = detail_fields(markup, HEADING, BLOCK, labels, nested_only)
    return {v["label"]: v["value"] for v in got["values"]}, got


def _page(paragraphs, inner_div=True):
    body = "".join(paragraphs)
    if inner_div:
        body = f"<div>{body}</div>"
    return f'<div class="page-h1"><span>X</span></div><div class="page-list-right">{body}</div>'


def test_detail_page_fields():
    values, got = _values(PAGE)
    assert got["company"] == "Acme & Sons"
    assert values["website"] == "https://acme.example"
    assert values["Date the files were received"] == " 7 December 2023"
    assert got["contents"].startswith("Tool maker.")


def test_label_rules():
    def case(paragraphs):
        return _values(_page(paragraphs), ["website"])[0]["website"]

    assert case(["<p><strong>Website:</strong> x</p>"]) == ""
    assert case(["<p><strong>Company website:</strong> x</p>"]) == " x"
    assert case(["<p><strong>website:</strong> acme.example</p>"]) == " acme.example"
    assert case(["<p><strong>website:</strong></p>"]) == "website:"
    assert case(["<p><strong>website:</strong> <a>x</a> (old)</p>"]) == " (old)"
    assert case(["<p><strong>a</strong><strong>website:</strong> x</p>"]) == ""
    assert case(["<p><strong>website:</strong> 1</p>", "<p><strong>website:</strong> 2</p>"]) == " 1"
    flat = _page(["<p><strong>website:</strong> y</p>"], inner_div=False)
    assert _values(flat, ["website"])[0]["website"] == " y"
    assert _values(flat, ["website"], nested_only=True)[0]["website"] == ""


def test_heading_and_block_rules():
    wide = PAGE.replace('class="page-h1"', 'class="wide page-h1"')
    assert detail_fields(wide, HEADING, BLOCK, [])["company"] == "Acme & Sons"
    no_heading = detail_fields(PAGE.split("</div>", 1)[1], HEADING, BLOCK, [])
    assert no_heading["company"] == "" and not no_heading["heading_found"]
    two = PAGE + '<div class="page-h1"><span>Other</span></div>'
    assert detail_fields(two, HEADING, BLOCK, [])["company"] == "Acme & Sons"


def test_parser_rules():
    root = parse_html("<div><p>a<b>b</p>c</div><script>var x = '</p>';</script><!-- c -->d")
    assert node_text(root) == "abcd"
    root = parse_html("<p>x</span>y</p><br>z")
    assert node_text(root) == "xyz"


def test_links_and_pager():
    listing = ('<div class="col-xs-12"><a href="/company/1">a</a><a href="../x">b</a>'
               '<a>c</a></div><a href="/out">d</a>')
    assert link_targets(listing, ".col-xs-12 a", "http://b.example.com/ajax/page_free/1") == [
        "http://b.example.com/company/1", "http://b.example.com/ajax/x"]
    based = '<base href="http://m.example.org/d/"><div class="col-xs-12"><a href="p?q=1&amp;r=2">x</a></div>'
    assert link_targets(based, ".col-xs-12 a", "http://b.example.com/") == [
        "http://m.example.org/d/p?q=1&r=2"]
    pager = '<span class="Page">1</span><span class="Page">9</span><span class="Page">3</span>'
    assert direct_texts(pager, ".Page") == ["1", "9", "3"]


def test_html_notices_job(spark):
    rows = [("a" * 64, "S", 100, PAGE, "d MMMM yyyy"),
            ("b" * 64, "S", 100, PAGE.replace("7 December 2023", "7 Dec 2023"), "d MMMM yyyy"),
            ("c" * 64, "S", 0, "", "d MMMM yyyy"),
            ("d" * 64, "S", 10, PAGE.split("</div>", 1)[1], "d MMMM yyyy")]
    df = spark.createDataFrame(rows, "sha256 string, sitename string, length long, value string, "
                                     "date_format string")
    df = df.select("*", F.lit(HEADING).alias("heading_selector"), F.lit(BLOCK).alias("block_selector"),
                   F.lit("website").alias("url_label"),
                   F.lit("Date the files were received").alias("date_label"))
    out = {r.sha256[0]: r for r in html_notices(df).collect()}
    assert out["a"].company == "Acme & Sons"
    assert out["a"].contents == ("Tool maker. Write to today.Date the files were received: "
                                 "7 December 2023website: https://acme.example")
    assert out["a"].company_url == "https://acme.example"
    assert out["a"].date_upload == "20231207" and out["a"].parse_error is None
    assert out["b"].date_upload == "" and out["b"].parse_error == "bad_date"
    assert out["c"].parse_error == "empty_body" and out["c"].company == ""
    assert out["d"].parse_error == "missing_heading" and out["d"].company_url == "https://acme.example"


def test_repeated_attribute_keeps_first_value():
    links = link_targets('<div class="x"><a href="/a" href="/b">t</a></div>', "div.x a",
                         "http://h.example/")
    assert links == ["http://h.example/a"]


def test_reading_goes_on_after_a_malformed_declaration():
    from leakledger.functions.html import node_text, parse_html
    assert node_text(parse_html("a<![x y]>c<template>d</template>")) == "acd"


def test_unclosed_and_stray_tags_take_linear_time():
    import time

    from leakledger.functions.html import detail_fields
    start = time.process_time()
    page = "<div class=b>" + "<p>x" * 50_000 + "</i>" * 50_000 + "<p><strong>website:</strong> y</div>"
    assert "True" in str(detail_fields(page, "h1", "div.b", ["website:", "other"]))
    assert time.process_time() - start < 20


@pytest.mark.parametrize("pattern", ["<a ", '<a b="', "<!-- ", "<a b='>", "</ ", "<script ", '<a <a b=">"', "< ", "<![cdata["])
@pytest.mark.parametrize("tail", ["", ">", "'>", '">'])
def test_hostile_pages_take_time_in_proportion(pattern, tail):
    # made-up pages of markup that never ends
    import time

    def taken(size):
        start = time.process_time()
        parse_html(pattern * (size // len(pattern)) + tail)
        return time.process_time() - start

    assert taken(400_000) < 3 * taken(200_000) + 0.3


def test_markup_that_is_cut_off_is_text():
    assert node_text(parse_html('a<b class="x">b</b><i title="')) == 'ab<i title="'
    assert node_text(parse_html("a<!-- b>c")) == "a<!-- b>c"
    link = parse_html('<a href="/x>one</a>').children[0]
    assert link.attrs == {"href": '"/x'} and node_text(link) == "one"
    closed = parse_html("<a href=/x/>one</a><b/>two").children
    assert [getattr(c, "tag", c) for c in closed] == ["a", "b", "two"]


def test_a_large_batch_of_pages_is_read_in_small_pieces():
    pages = [f"<h1>Acme {i}</h1>" for i in range(1000)]
    same = lambda x: pa.array([x] * len(pages))
    batch = (pa.array(pages), same("h1"), same("div"), same(["Website"]), same(False))
    pieces = list(detail_fields_udf.func(iter([batch])))
    assert max(map(len, pieces)) <= PIECE_ROWS
    assert [r["company"] for piece in pieces for r in piece.to_pylist()] == [f"Acme {i}" for i in range(1000)]
