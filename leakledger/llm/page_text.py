"""Main text of web pages, by their landmarks and by what a host repeats on its pages."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.functions.html import END, START, TEXT, tokens
from leakledger.llm.common import append_columns
from leakledger.session import materialize

#: Words that a repeated run has at least.
RUN_WORDS = 12
#: A repeated run is on this share of a host's distinct pages, and on so many pages at least.
RUN_SHARE, RUN_PAGES = 0.5, 4
#: Pages of a host in one suffix array, on average.
BLOCK_PAGES = 128

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)

#: Elements whose content is never read.
UNREAD = frozenset("script style noscript template textarea select svg iframe object title".split())
#: Elements that never have an end tag, and those that don't break a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr"
                   .split())
#: Elements and words of class, id or role that mark what isn't main text.
ASIDE = frozenset("nav aside footer button menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "cookie cookies consent notice notices alert newsletter subscribe subscription signup sidebar "
    "aside menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment comments "
    "discussion replies reply disqus share sharing social related recommended widget popup modal "
    "login search pagination pager complementary contentinfo site-header site-footer main-navigation "
    "cookie-banner cookie-notice comments-area comment-list related-posts share-buttons "
    "social-share ad-container ad-slot".split())
#: What such a name may be followed by, as in comments-section.
HOLDERS = frozenset("area bar block box container content form holder inner items links list panel "
                    "section slot unit wrap wrapper".split())
#: The names that count for elements inside a line, and for articles within a page.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
REMARKS = frozenset("comment comments reply replies discussion disqus".split())
#: Elements that an open head may hold; anything else ends it.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes".split())
MAIN = frozenset(("article", "main"))

#: What a block is: main text, left to the comparison of a host's pages alone, or neither.
MAIN_TEXT, OPEN, OUTSIDE = 2, 1, 0
#: Pages are compared if they share a host and the kind of their blocks.
SITE = ["host", "kind"]


def _named(attributes: dict, names: frozenset) -> bool:
    """Whether a class, id or role is one of the names, alone or with a HOLDERS word after it."""
    given = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).lower().split()
    for name in given:
        first, *others = re.split("[-_]+", name)
        if name in names or first in names and HOLDERS.issuperset(others):
            return True
    return False


def _is_aside(tag: str, attributes: dict, in_main: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("body", "html"):
        return False
    if tag in MAIN:
        return _named(attributes, REMARKS)
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" \
            or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    return _named(attributes, ADVERTS if tag in INLINE else ASIDE_NAMES)


def blocks(html: str | None) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with its kind; white space is one space.

    Reads tags one after another. End tags that close nothing are ignored, unclosed elements
    end with the element around them, and markup that is cut off ends with the page. A head
    ends where text or an element of the body begins. Forms are left out, unless they stand
    around an article or main element or hold most of the page's text.
    """
    found, text = [], []
    # open block elements: tag, whether inside the main text, outside it for good, in a form
    stack, count = [("", False, False, False)], {}
    # an element without text: its tag, and how many of that tag and of blocks are open in it
    silent, same, inner = None, 0, 0

    def flush() -> None:
        line = " ".join("".join(text).split())
        text.clear()
        if line:
            _, in_main, aside, in_form = stack[-1]
            found.append((OUTSIDE if aside else MAIN_TEXT if in_main else OPEN, in_form, line))

    def end_head() -> None:
        flush()
        stack.pop()
        count["head"] -= 1

    for kind, tag, *more in tokens(html or ""):
        if silent:
            if tag == silent and kind in (START, END):
                same += (1 if kind == START and not more[1] else -1 if kind == END else 0)
                if not same:
                    silent = None
                    continue
            block = kind in (START, END) and tag not in INLINE and tag not in VOID and tag not in UNREAD
            if silent in UNREAD or not block or kind == START and silent != "p":
                inner += block and kind == START
                continue
            # a paragraph ends with the next block, other elements with the block around them
            if silent != "p" and inner:
                inner -= 1
                continue
            silent = None
        if kind == TEXT:
            if stack[-1][0] == "head" and tag.strip():
                end_head()
            text.append(tag)
            continue
        if kind not in (START, END):
            continue
        if tag in UNREAD:
            text.append(" ")
            if kind == START and not more[1]:
                silent, same, inner = tag, 1, 0
            continue
        if stack[-1][0] == "head" and kind == START and tag not in IN_HEAD:
            end_head()
        if tag not in INLINE:
            flush()
        if tag in INLINE or tag == "p":
            if kind == START and tag not in VOID and not more[1] and _is_aside(tag, more[0], True):
                silent, same, inner = tag, 1, 0
            continue
        if kind == END:
            if count.get(tag):
                while True:
                    closed = stack.pop()[0]
                    count[closed] -= 1
                    if closed == tag:
                        break
        elif tag not in VOID:
            _, in_main, aside, in_form = stack[-1]
            aside = aside or _is_aside(tag, more[0], in_main or tag in MAIN)
            stack.append((tag, in_main or tag in MAIN, aside,
                          tag == "form" or in_form and tag not in MAIN))
            count[tag] = count.get(tag, 0) + 1
    flush()
    best = max((kind for kind, _, _ in found), default=OUTSIDE)
    size = {True: 0, False: 0}
    for kind, in_form, line in found:
        size[in_form] += len(line) * (kind == best)
    forms = size[True] > size[False]
    return [(kind if kind == best and (forms or not in_form) else OUTSIDE, line)
            for kind, in_form, line in found]


def run_hashes(words: list[str]) -> np.ndarray:
    """Hashes of all runs of RUN_WORDS words, in the order of their first words."""
    each = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in words),
                       np.uint64, len(words))
    hashes = np.zeros(max(0, len(words) - RUN_WORDS + 1), np.uint64)
    for i in range(RUN_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(hashes)]
    return hashes.view(np.int64)


def _in_runs(words: list[str], runs: list[int]) -> np.ndarray:
    """Which of the words lie in one of the runs, given by their hashes."""
    starts = np.flatnonzero(np.isin(run_hashes(words), np.array(runs, np.int64)))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + RUN_WORDS, -1)
    return np.cumsum(edge)[:-1] > 0


def without_runs(text: str, runs: list[int]) -> str:
    """The text without the words that lie in one of the runs, given by their hashes."""
    words = text.split()
    return " ".join(w for w, inside in zip(words, _in_runs(words, runs)) if not inside)


def without_site_lines(text: str, runs: list[int]) -> str:
    """An article without the lines that lie in the runs as a whole, such as a site's notices.

    A line that says anything else stays as it is. If such lines are half of the article or
    more, the host has it in several versions, and all of it stays.
    """
    lines = [line.split() for line in text.split("\n")]
    inside = _in_runs([w for line in lines for w in line], runs)
    ends = np.cumsum([len(line) for line in lines])
    whole = [inside[end - len(line):end].all() for line, end in zip(lines, ends)]
    if 2 * sum(len(line) for line, out in zip(lines, whole) if out) >= len(inside):
        whole = [False] * len(lines)
    return " ".join(w for line, out in zip(lines, whole) if not out for w in line)


def shared_runs(texts: list[str]) -> list[int]:
    """Hashes of the runs of RUN_WORDS words that a share of RUN_SHARE of the texts holds.

    The texts' words stand one after another, and their suffixes are sorted by ever more of
    their first words. Suffixes that begin with the same run then share a place in the order.
    Those whose first words too few texts hold are left out of the next sorting.
    """
    streams = [t.split() for t in texts]
    words, sizes = [w for s in streams for w in s], np.array([len(s) for s in streams])
    place = pa.array(words, pa.string()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
    left, sorted_by = np.arange(len(words)), 1
    while True:
        if sorted_by == RUN_WORDS:
            # runs that go on into the next text don't count
            left = left[left + RUN_WORDS <= ends[text[left]]]
        held = np.unique(place[left] * len(texts) + text[left]) // len(texts)
        often = np.bincount(held) >= RUN_SHARE * len(texts)
        left = left[often[place[left]]]
        if sorted_by == RUN_WORDS or not len(left):
            break
        step = min(sorted_by, RUN_WORDS - sorted_by)
        later = np.full(len(words) + step, -1)
        later[left] = place[left]
        left = left[later[left + step] >= 0]
        place[left] = np.unique(place[left] * (len(words) + 1) + later[left + step], return_inverse=True)[1]
        sorted_by += step
    first = left[np.unique(place[left], return_index=True)[1]]
    return [int(run_hashes(words[at:at + RUN_WORDS])[0]) for at in first]


def _unpacked(text: bytes) -> str:
    return zlib.decompress(text).decode()


def _repeated_runs(texts: DataFrame) -> DataFrame:
    """host, kind, stream and repeated: hashes of the runs in a text that many of its site's texts hold.

    texts: host, kind, stream (a digest of the text), packed (the text, compressed) and again
    (whether an earlier row is known to have the same text). Equal texts count as one, so
    copies of a page don't erase it.

    A host's texts are dealt into blocks with a suffix array each, so no task holds a whole
    host. A run that half of the host holds is held by half of some block, so the blocks name
    every such run; all texts of the host are then searched for the named runs and counted.
    The named runs of a host are few: about as many as a few of its pages have words. The small
    tables are stored in between, so that Spark knows their size and needn't deal out the texts
    to join them.
    """
    texts = texts.where(~F.col("again") & (F.col("kind") != OUTSIDE)).select(*SITE, "stream", "packed")
    sites = materialize(texts.select(*SITE, "stream").distinct().groupBy(*SITE)
                        .agg(F.count("*").alias("pages")).where(F.col("pages") >= RUN_PAGES), "page-hosts")
    block = F.pmod(F.xxhash64("stream"), F.ceil(F.col("pages") / BLOCK_PAGES))

    def search(dealt: pa.Table) -> pa.Table:
        distinct = dict(zip(dealt.column("stream").to_pylist(), dealt.column("packed").to_pylist()))
        runs = shared_runs([_unpacked(x) for x in distinct.values()])
        return pa.table({"host": pa.array([dealt.column("host")[0].as_py()] * len(runs), pa.string()),
                         "kind": pa.array([dealt.column("kind")[0].as_py()] * len(runs), pa.int32()),
                         "run": pa.array(runs, pa.int64())})

    named = materialize(
        texts.join(sites, SITE).select(*SITE, block.alias("block"), "stream", "packed")
        .groupBy(*SITE, "block").applyInArrow(search, "host string, kind int, run long")
        .groupBy(*SITE).agg(F.collect_set("run").alias("named")), "named-runs")
    compute = lambda batch: ([np.intersect1d(run_hashes(_unpacked(x["packed"]).split()), x["named"])
                              for x in batch],)
    searched = texts.join(named, SITE).select(*SITE, "stream", F.struct("packed", "named").alias("found"))
    runs = materialize(append_columns(searched, "found", compute, "runs array<long>")
                       .select(*SITE, "stream", F.explode("runs").alias("run")).distinct(), "page-runs")
    often = runs.groupBy(*SITE, "run").agg(F.count("*").alias("held")).join(sites, SITE) \
        .where(F.col("held") >= F.greatest(F.lit(RUN_PAGES), F.col("pages") * RUN_SHARE)) \
        .select(*SITE, "run")
    return materialize(runs.join(often, [*SITE, "run"]).groupBy(*SITE, "stream")
                       .agg(F.collect_list("run").alias("repeated")), "repeated-runs")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's main text.

    Landmarks tell what may be main text: in a page with an article or main element only its
    text, and never menus, forms, asides, footers and elements named as adverts, notices,
    comments and the like. What is left of each page is compared with all others of the same
    host, through suffix arrays, for runs of 12 or more words that half of its distinct pages
    hold. Pages without landmarks lose these runs. Articles lose the lines that consist of them,
    such as notices without a telling name, and nothing else. What fewer than 4 pages share
    always stays, such as an article in several versions.
    Null, empty and textless pages have an empty text; pages without a host form one host.
    """
    seen = set()  # of one task, as functions travel with each task

    def read(batch: list) -> tuple:
        kinds, streams, packed, again = [], [], [], []
        for page in batch:
            found = [(kind, line) for kind, line in blocks(page["html"]) if kind != OUTSIDE]
            text = "\n".join(line for _, line in found).encode()
            kinds.append(found[0][0] if found else OUTSIDE)
            streams.append(xxhash.xxh3_128_digest(text))
            packed.append(zlib.compress(text, 1))
            key = page["host"], kinds[-1], streams[-1]
            again.append(key in seen)
            seen.add(key)
        return kinds, streams, packed, again

    def strip(batch: list) -> tuple:
        texts = []
        for page in batch:
            text, runs = _unpacked(page["packed"]), page["repeated"]
            remove = without_site_lines if page["kind"] == MAIN_TEXT else without_runs
            texts.append(remove(text, runs) if runs else text.replace("\n", " "))
        return (texts,)

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    texts = materialize(append_columns(
        pages.select("page_id", "url", host.alias("host"), F.struct("html", host.alias("host")).alias("page")),
        "page", read, "kind int, stream binary, packed binary, again boolean").drop("page"), "page-texts")
    compared = texts.join(_repeated_runs(texts), [*SITE, "stream"], "left") \
        .select("page_id", "url", F.struct("packed", "kind", "repeated").alias("found"))
    return append_columns(compared, "found", strip, "text string").drop("found") \
        .withColumn("n_chars", F.length("text").cast("long"))
