"""Chat layouts, page text and URL verdicts on small made-up rows."""
import random
import time
from collections import Counter

import pytest
from leakledger.llm import chat, page_text, url_filter
from pyspark.sql import functions as F


def test_layouts_give_the_same_turns(spark):
    want = [("user", "hi </s>"), ("assistant", "yes \\a <|im_end|>")]
    frames = [
        spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(want)][::-1],
                              "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, want)], "conv_id long, messages array<struct<role: string, content: string>>"),
        spark.createDataFrame([([("human", want[0][1]), ("gpt", want[1][1])],)],
                              "conversations array<struct<`from`: string, value: string>>"),
        spark.createDataFrame([(want[0][1], want[1][1], 5)], "prompt string, response string, other int"),
        spark.createDataFrame([(want[0][1], "", want[1][1])], "instruction string, input string, output string"),
    ]
    for frame in frames:
        formatted = chat.format_turns(chat.canonical_turns(frame))
        row = chat.read_turns(formatted).first()
        assert [tuple(t) for t in row["turns"]] == want and row["loss_text"] == want[1][1]
        assert "</s>" not in row["formatted"] and row["formatted"].count(chat.END) == 2
        assert sum(r["length"] for r in row["loss_mask"]) == len(row["formatted"])
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.createDataFrame([(1,)], "number int"))


def test_loss_text_follows_the_mask(spark):
    records = spark.createDataFrame([([("user", "one"), ("assistant", "[INST] two \\"), ("assistant", "three")],)],
                                    "messages array<struct<role: string, content: string>>")
    formatted = chat.format_turns(chat.canonical_turns(records))
    assert chat.read_turns(formatted).first()["loss_text"] == "[INST] two \\three"
    shorter = "transform(loss_mask, x -> struct(x.length - int(x.loss) as length, x.loss))"
    assert chat.read_turns(formatted.withColumn("loss_mask", F.expr(shorter))).first()["loss_text"] != "[INST] two \\three"
    other = "transform(loss_mask, (x, i) -> struct(x.length, i = 1 as loss))"
    assert chat.read_turns(formatted.withColumn("loss_mask", F.expr(other))).first()["loss_text"] == "one"


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, None, None, None), (2, 0, "assistant", ""), (3, 0, "a<|im_sep|>b", "x\n")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(frame).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in got.items()} == {1: (2, 0), 2: (1, 0), 3: (1, 0)}
    assert chat.conversation_digests(frame.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class="cookie-note">
<p>notice</div><article><h1>A &amp; B</h1><p>one<b>two</b> <i>three<br>four<p>five &lt;six&gt;<script>"</p>"</script>
<aside>side</aside><![x y]>seven<form>mail</form><section id=comments><p>first!</section></article><footer>f</footer>"""


def test_landmarks_decide():
    found = [line for kind, line in page_text.blocks(PAGE) if kind == page_text.MAIN_TEXT]
    assert " ".join(found) == "A & B onetwo three four five <six> seven"
    assert page_text.blocks(None) == page_text.blocks("<p>") == []
    assert len(page_text.blocks("<div>" * 100_000 + "x" + "</b></p>" * 100_000)) == 1


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>story</article></div>',
    '<form action="/"><input><div><article>story<form>mail</form></article></div></form>',
    '<main><form><article>story</article></form></main>',
    '<form id="page"><div>a whole story</div></form><div>note</div>',
    '<head><meta charset="utf-8"><title>T</title><body><article>story</article>',
    '<head><title>T</title><p>story', '<head><title>T</title>story', '<head><title>T</title><b>story</b>'])
def test_elements_around_the_text_do_not_hide_it(page):
    assert "story" in " ".join(line for kind, line in page_text.blocks(page) if kind != page_text.OUTSIDE)
    assert not any("mail" in line for kind, line in page_text.blocks(page) if kind != page_text.OUTSIDE)


def test_repeats_within_a_host_are_removed(spark):
    note = "all rights reserved by the people who wrote this page long ago"
    rows = [(i, f"http://A.test/{i}", f"<div>{note}</div><div>{i} stories go their own way {i}</div>") for i in range(5)]
    rows += [(5, "http://b.test/", f"<div>{note}</div>"), (6, None, None), (7, "x", ""), (8, "http://b.test/", PAGE)]
    got = {r["page_id"]: r for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["text"] == f"{i} stories go their own way {i}" for i in range(5))
    assert got[5]["text"] == note and got[6]["text"] == got[7]["text"] == "" and got[6]["n_chars"] == 0


def test_suffix_order_finds_the_runs_that_half_of_the_texts_hold():
    draw = random.Random(5)
    for size in (1, 2, 5, 9):
        for letters in ("a", "ab", "abc"):
            # made-up texts of few different words, so that runs repeat, overlap and meet text ends
            texts = [" ".join(draw.choices(letters, weights=(30, 1, 1)[:len(letters)], k=draw.randrange(40)))
                     for _ in range(size)]
            held = Counter(h for t in texts for h in set(page_text.run_hashes(t.split(" ")).tolist()))
            found = page_text.shared_runs(texts)
            assert len(found) == len(set(found))
            assert set(found) == {h for h, n in held.items() if n >= page_text.RUN_SHARE * size}


def test_repeats_are_counted_over_a_whole_host(spark):
    note = "all rights reserved by the people who wrote this page long ago"
    pages = spark.range(12_000).selectExpr(
        "id page_id", "concat('http://large.test/', id) url",
        f"concat('<div>story ', id, '</div>', if(id % 3 > 0, '<div>{note}</div>', '')) html")
    got = page_text.main_text(pages)
    assert got.count() == 12_000 and got.where("text <> concat('story ', page_id)").count() == 0


def test_a_phrase_on_few_pages_of_a_large_host_stays(spark):
    phrase = "the court said on monday that it would hear the case next year"
    pages = spark.range(2_000).selectExpr(
        "id page_id", "concat('http://large.test/', id) url",
        f"concat('<div>story ', id, '</div>', if(id % 40 = 0, '<div>{phrase}</div>', '')) html")
    got = page_text.main_text(pages)
    assert got.where(f"text = concat('story ', page_id, ' {phrase}')").count() == 50


def test_articles_lose_the_lines_that_half_of_a_host_repeats(spark):
    # made-up notice that no class name gives away
    note = "this site is paid for by its readers so please think of giving something today"
    story = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"http://a.test/{i}", f"<article><p>story {i}</p><p>{'own words ' * 9}{i}</p><p>{note}</p>"
                                      f"<p>{i} wrote: {note}</p></article>") for i in range(6)]
    rows += [(i, f"http://b.test/{i}", f"<article><p>{story}</p><p>version {i}</p></article>") for i in range(6, 12)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i} {'own words ' * 9}{i} {i} wrote: {note}" if i < 6 else f"{story} version {i}"
                   for i in range(12)}


# made-up adverts, notices and comments inside and beside an article
@pytest.mark.parametrize("aside", [
    '<p class="advertisement">buy</p>', '<span class="advert">buy</span>', "<p hidden>buy</p>", "<p hidden>buy",
    '<div class="comments-section"><p>buy</p></div>', '<div class="ad_box">buy</div>',
    '</article><article class="comment">buy</article><article>', '<b style="display: none">buy</b>',
    '<span class="ad">buy<span>buy</span>buy</span>', "<template><p>buy</p></template>"])
def test_what_is_not_the_article_goes(aside):
    page = f"<article><p>one</p>{aside}<p>two <em class='comment'>three</em></p><div class='shared-study'>four</div></article>"
    assert " ".join(line for kind, line in page_text.blocks(page) if kind) == "one two three four"


@pytest.mark.parametrize("pattern", ['<a b="x" ', '<a b="', "<script ", "<p hidden>", "<!-- "])
def test_pages_cut_off_inside_a_tag_are_read_at_once(pattern):
    # made-up pages of unfinished markup
    start = time.process_time()
    page_text.blocks("<article>text" + pattern * 20_000)
    page_text.blocks("<article>text" + pattern * 20_000 + ">")
    assert time.process_time() - start < 5


def test_versions_of_an_article_keep_their_words(spark):
    story = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"http://a.test/{i}", f"<div>{story} version {i}</div>" if i < 3 else f"<div>page {i}</div>")
            for i in range(8)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.where("page_id < 3").collect()} == \
        {i: f"{story} version {i}" for i in range(3)}


def test_url_rules_and_classifier(spark):
    # made-up labelled addresses
    labelled = spark.createDataFrame([(f"http://{n}.test/", y) for y, names in (
        (1, "casino-win best-casino casino-play"), (0, "garden library weather")) for n in names.split()],
        "url string, label int")
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://EXAMPLE.net/en/1?x", "http://a.example.net/de", "http://casinos.test", "http://gardens.test/a#b",
            None, "no address", "http://notexample.net", "http://x.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge(pages, rules, url_filter.fit(labelled)).orderBy("page_id").collect()]
    assert got[:4] == [("example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de", "net/", "block"),
                       ("casinos.test", "", None, "block"), ("gardens.test", "/a", None, "allow")]
    assert got[4][:3] == got[5][:3] == ("", "", None) and got[7][:3] == ("x.net", "", None)
