"""Reading fields out of leak-site pages.

Pages are read from front to back into a light tree under these rules: no end tag is
implied, an end tag closes back to the nearest open element of its name, stray end tags are
ignored and void elements never open. Entities are decoded. Comments, script and style give
no text. Every character is read a fixed number of times, whatever a page holds, so a
hostile one takes no longer than another of its size. Selectors are descendant chains of
compound steps (`tag`, `.class`, `tag.class`, `#id`); classes match by whitespace-separated
token.

Each page is parsed once per pass; the Arrow UDFs at the bottom return every field a
job needs from that one parse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from leakledger.functions.batches import in_pieces
from leakledger.functions.urls import resolve_reference

# Elements that never hold content, so never stay open.
VOID_ELEMENTS = frozenset([
    "area", "base", "basefont", "bgsound", "br", "col", "command", "embed", "frame",
    "hr", "image", "img", "input", "isindex", "keygen", "link", "menuitem", "meta",
    "nextid", "param", "source", "spacer", "track", "wbr",
])

# Elements whose content is never page text.
NON_TEXT_ELEMENTS = frozenset(["script", "style"])

_ASCII_SPACE = re.compile(r"[ \t\n\f\r]+")


class Comment(str):
    """A comment node: it occupies a child position but carries no text."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return _ASCII_SPACE.split(value.strip()) if value else []


_TAG_NAME = re.compile(r"[a-zA-Z][^\t\n\r\f />\x00]*+")
# What comes next inside a tag: its end, or an attribute's name and perhaps an equals sign.
_NEXT_ATTRIBUTE = re.compile(r"[\s/]*+(?:(>)|([^\s/>][^\s/=>]*+)(\s*+=++\s*+)?+)")
_BARE_VALUE = re.compile(r"[^>\s]*+")
_END_TAG_NAME = re.compile(r"\s*+([a-zA-Z][-.a-zA-Z0-9:_]*+)\s*+>")
_SECTION = re.compile(r"\s*+([a-zA-Z][-_.a-zA-Z0-9]*+)")
_SECTION_ENDS = {**dict.fromkeys(("temp", "cdata", "ignore", "include", "rcdata"), r"]\s*+]\s*+>"),
                 **dict.fromkeys(("if", "else", "endif"), r"]\s*+>")}

#: Kinds of what tokens() yields.
START, END, TEXT, COMMENT = "start", "end", "text", "comment"


def _attributes(markup: str, at: int, last_end: int) -> tuple[dict, int, bool]:
    """A start tag's attributes, from the end of its name on, where the tag ends and whether
    it closes its element.

    A repeated attribute keeps its first value. last_end is the page's last '>'. A quoted
    value counts as one only if it closes before that; otherwise it ends like an unquoted
    value. So every tag that begins before last_end has an end, and none is read again.
    """
    attrs = {}
    while True:
        found = _NEXT_ATTRIBUTE.match(markup, at)
        at = found.end()
        if found[1]:
            return attrs, at, found[0].endswith("/>")
        value = ""
        if found[3]:
            quote = markup[at]
            end = markup.find(quote, at + 1, last_end) if quote in "\"'" else -1
            if end >= 0:
                value, at = markup[at + 1:end], end + 1
            else:
                bare = _BARE_VALUE.match(markup, at)
                value, at = bare[0], bare.end()
        attrs.setdefault(found[2].lower(), unescape(value) if "&" in value else value)


def tokens(markup: str) -> Iterator[tuple]:
    """A page's parts in order: (START, tag, attributes, whether it closes itself),
    (END, tag), (TEXT, text with entities decoded) and (COMMENT, text).

    The content of script and style is one text; if such an element is never closed, the page
    ends with it. Markup that is cut off is text.
    """
    at, size, last_end = 0, len(markup), markup.rfind(">")
    missing = set()

    def end_of(pattern: str, start: int) -> int:
        """Where the next match ends, or -1; what is missing once is not looked for again."""
        found = None if pattern in missing else re.compile(pattern, re.I).search(markup, start)
        if found is None:
            missing.add(pattern)
            return -1
        return found.end()

    while at < size:
        if markup[at] != "<":
            end = markup.find("<", at)
            end = end if end >= 0 else size
            yield TEXT, unescape(markup[at:end])
            at = end
            continue
        if at > last_end:
            # no tag ends any more
            yield TEXT, unescape(markup[at:])
            return
        follows = markup[at + 1]
        if name := _TAG_NAME.match(markup, at + 1):
            tag = name[0].lower()
            attrs, at, closed = _attributes(markup, name.end(), last_end)
            yield START, tag, attrs, closed
            if tag in NON_TEXT_ELEMENTS and not closed:
                end = end_of(rf"</\s*+{tag}\s*+>", at)
                if end < 0:
                    return
                yield TEXT, markup[at:markup.rindex("<", at, end)]
                yield END, tag
                at = end
        elif follows == "/":
            if name := _END_TAG_NAME.match(markup, at + 2):
                yield END, name[1].lower()
                at = name.end()
            else:
                name, end = _TAG_NAME.match(markup, at + 2), markup.find(">", at)
                if name:
                    yield END, name[0].lower()
                elif end > at + 2:
                    yield COMMENT, markup[at + 2:end]
                at = end + 1
        elif follows in "!?":
            end, comment = -1, None
            if markup.startswith("<!--", at):
                end = end_of(r"--\s*+>", at + 4)
                comment = markup[at + 4:markup.rfind("--", at + 4, end)] if end >= 0 else None
            elif markup.startswith("<![", at) and (section := _SECTION.match(markup, at + 3)) \
                    and section[1].lower() in _SECTION_ENDS:
                end = end_of(_SECTION_ENDS[section[1].lower()], at + 3)
            else:
                end = markup.find(">", at) + 1
                if follows == "!" and markup[at + 2:at + 9].lower() != "doctype":
                    comment = markup[at + 2:end - 1]
            if end < 0:
                end = markup.find(">", at) + 1
                yield TEXT, unescape(markup[at:end])
            elif comment is not None:
                yield COMMENT, comment
            at = end
        else:
            yield TEXT, "<"
            at += 1


def parse_html(markup: str) -> Element:
    """The page's elements under a root; neighbouring texts are one child."""
    root = Element("#document", {}, None)
    opened, open_tags, text = [root], Counter(), []

    def end_text() -> None:
        if text:
            opened[-1].children.append("".join(text))
            text.clear()

    for kind, value, *more in tokens(markup):
        if kind == TEXT:
            if value:
                text.append(value)
        elif kind == START:
            end_text()
            element = Element(value, more[0], opened[-1])
            opened[-1].children.append(element)
            if value not in VOID_ELEMENTS and not more[1]:
                opened.append(element)
                open_tags[value] += 1
        elif kind == COMMENT:
            end_text()
            opened[-1].children.append(Comment(value))
        # an end tag that closes nothing is ignored without a search
        elif open_tags[value]:
            end_text()
            while True:
                closed = opened.pop().tag
                open_tags[closed] -= 1
                if closed == value:
                    break
    end_text()
    return root


# ---------------------------------------------------------------- selectors

_STEP = re.compile(r"([A-Za-z][A-Za-z0-9_-]*|\*)?((?:[.#][A-Za-z0-9_-]+)*)$")


def parse_selector(selector: str | None) -> list[tuple]:
    """'div.page-h1 span' -> [('div', ('page-h1',), None), ('span', (), None)].

    A missing, empty or unsupported selector gives no steps, which match nothing: one
    bad rule row then yields no fields for its pages instead of failing the job.
    """
    steps = []
    for part in (selector or "").split():
        m = _STEP.match(part)
        if not m:
            return []
        tag = m.group(1)
        tag = None if tag in (None, "*") else tag.lower()
        classes, ident = [], None
        for token in re.findall(r"[.#][A-Za-z0-9_-]+", m.group(2)):
            if token[0] == ".":
                classes.append(token[1:])
            else:
                ident = token[1:]
        steps.append((tag, tuple(classes), ident))
    return steps


def _matches(element: Element, step: tuple) -> bool:
    tag, classes, ident = step
    if tag is not None and element.tag != tag:
        return False
    if ident is not None and element.attrs.get("id") != ident:
        return False
    if classes:
        own = element.classes
        return all(c in own for c in classes)
    return True


def iter_elements(node: Element):
    """Descendant elements in document order, without recursion."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def first_match(node: Element, step: tuple) -> Element | None:
    for element in iter_elements(node):
        if _matches(element, step):
            return element
    return None


def scoped_first(node: Element, steps: list[tuple]) -> Element | None:
    """The first element of the first step, then the first of the next step inside it..."""
    if not steps:
        return None
    for step in steps:
        node = first_match(node, step)
        if node is None:
            return None
    return node


def select_all(node: Element, steps: list[tuple]) -> list[Element]:
    """All elements matching a descendant chain, in document order."""
    if not steps:
        return []
    found = []
    last = len(steps) - 1
    stack = [(iter(node.children), 0)]
    while stack:
        children, matched = stack[-1]
        for child in children:
            if isinstance(child, Element):
                inner = matched
                if _matches(child, steps[matched]):
                    if matched == last:
                        found.append(child)
                    else:
                        inner = matched + 1
                stack.append((iter(child.children), inner))
                break
        else:
            stack.pop()
    return found


def node_text(node) -> str:
    """All text in document order, joined with nothing between nodes."""
    if isinstance(node, Comment):
        return ""
    if isinstance(node, str):
        return node
    if node.tag in NON_TEXT_ELEMENTS:
        return ""
    parts = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                if child.tag not in NON_TEXT_ELEMENTS:
                    stack.append(iter(child.children))
                    break
            elif not isinstance(child, Comment):
                parts.append(child)
        else:
            stack.pop()
    return "".join(parts)


# ------------------------------------------------------------ field readers

def _first_strongs(block: Element) -> list[tuple[Element, Element]]:
    """Each p inside the block that holds a strong, in document order, with its first one.

    One walk: a strong is the first of every p around it that has none yet.
    """
    found, waiting, stack = {}, [], [(block, iter(block.children))]
    paragraphs = []
    while stack:
        for child in stack[-1][1]:
            if isinstance(child, Element):
                if child.tag == "strong":
                    found.update((id(p), child) for p in waiting)
                    waiting.clear()
                elif child.tag == "p":
                    waiting.append(child)
                    paragraphs.append(child)
                stack.append((child, iter(child.children)))
                break
        else:
            closed = stack.pop()[0]
            if waiting and waiting[-1] is closed:
                waiting.pop()
    return [(p, found[id(p)]) for p in paragraphs if id(p) in found]


def labelled_value(block: Element | None, label: str, nested_only: bool = False):
    """The value beside the first bold label containing `label` (case-sensitive).

    Candidates are the p elements inside the block, in document order (with nested_only,
    only those below a descendant element). In each, only the first strong counts. The
    value is the text of the last child node of that strong's parent, untrimmed.
    Returns (value, matched).
    """
    if block is None or label is None:
        return "", False
    last = None
    for p, strong in _first_strongs(block):
        if nested_only and p.parent is block or strong is last:
            continue
        last = strong
        if label in node_text(strong):
            return node_text(strong.parent.children[-1]), True
    return "", False


def detail_fields(markup: str | None, heading_selector: str, block_selector: str,
                  labels, nested_only: bool = False) -> dict:
    """Company heading, description block and labelled values of one detail page."""
    root = parse_html(markup or "")
    heading = scoped_first(root, parse_selector(heading_selector))
    block = scoped_first(root, parse_selector(block_selector))
    values = []
    for label in (labels if labels is not None else []):
        value, matched = labelled_value(block, label, bool(nested_only))
        values.append({"label": label, "value": value, "matched": matched})
    return {
        "company": node_text(heading) if heading is not None else "",
        "heading_found": heading is not None,
        "contents": node_text(block) if block is not None else "",
        "block_found": block is not None,
        "values": values,
    }


def direct_texts(markup: str | None, selector: str) -> list[str]:
    """Text nodes directly inside each element matching the selector, in document order."""
    root = parse_html(markup or "")
    out = []
    for element in select_all(root, parse_selector(selector)):
        out.extend(c for c in element.children if type(c) is str)
    return out


def base_url(root: Element, page_url: str | None) -> str | None:
    """The page's <base href> resolved against its URL, else the URL itself."""
    base = first_match(root, ("base", (), None))
    if base is not None and "href" in base.attrs and page_url is not None:
        try:
            return urljoin(page_url, base.attrs["href"].strip())
        except ValueError:
            return page_url
    return page_url


def link_targets(markup: str | None, selector: str, page_url: str | None) -> list[str]:
    """href of every matching element that has one, made absolute, in document order."""
    root = parse_html(markup or "")
    base = base_url(root, page_url)
    out = []
    for element in select_all(root, parse_selector(selector)):
        if "href" not in element.attrs:
            continue
        href = element.attrs["href"].strip()
        out.append(resolve_reference(base, href))
    return out


def rule_fields(markup: str | None, page_url: str | None, strategy: str | None,
                selector: str | None) -> dict:
    """What one link rule needs from a page, from one parse.

    base: the page's <base href> resolved against its URL, else the URL. labels: direct
    text nodes of the selector's elements (strategy last_page). links: absolute hrefs of
    the selector's elements (strategy links).
    """
    root = parse_html(markup or "")
    base = base_url(root, page_url)
    labels, links = [], []
    if strategy == "last_page":
        for element in select_all(root, parse_selector(selector)):
            labels.extend(c for c in element.children if type(c) is str)
    elif strategy == "links":
        for element in select_all(root, parse_selector(selector)):
            if "href" not in element.attrs:
                continue
            href = element.attrs["href"].strip()
            links.append(resolve_reference(base, href))
    return {"base": base, "labels": labels, "links": links}


# ------------------------------------------------------------------ UDFs

DETAIL_FIELDS_TYPE = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("heading_found", T.BooleanType()),
    T.StructField("contents", T.StringType()),
    T.StructField("block_found", T.BooleanType()),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("matched", T.BooleanType()),
    ]))),
])


@arrow_udf(DETAIL_FIELDS_TYPE)
def detail_fields_udf(pages: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """detail_fields of each row: markup, heading selector, block selector, labels, nested_only."""
    return in_pieces(pages, detail_fields, DETAIL_FIELDS_TYPE)


RULE_FIELDS_TYPE = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])


@arrow_udf(RULE_FIELDS_TYPE)
def rule_fields_udf(pages: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """rule_fields of each row: markup, page URL, strategy, selector."""
    return in_pieces(pages, rule_fields, RULE_FIELDS_TYPE)
