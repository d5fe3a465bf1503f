"""Main text of web pages by composite text density.

For every element the density is its characters per tag, lowered by the share
of link text. The element whose children's densities add up highest holds the
article; only elements at least as dense as the thinnest one on the path from
the densest element up to the body are considered.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
MARK = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("""head script style noscript template nav header footer aside button select textarea iframe
    object svg canvas audio video dialog menu""".split()) | RAW
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr header menu modal nav navbar navigation newsletter
    notice overlay pagination paywall popup promo related reply replies respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
#: Those that mark readers' words, which can be longer than the article.
DISCUSSION = frozenset("comment comments disqus reply replies respond".split())
ARTICLE = frozenset("article body content entry main post story text".split())
#: Furniture even beside a word for the article, as in post-comments or content-sidebar.
DECISIVE = DISCUSSION | frozenset("breadcrumb breadcrumbs footer menu nav navbar navigation sidebar".split())
#: A name with one of these tells what the element has, not what it is.
STATES = frozenset("closed disabled enabled has no open with without".split())
#: A start tag on the left ends an open element on the right, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html body article section main div table ul ol dl td th blockquote nav header footer aside form select".split())


class Element:
    __slots__ = ("tag", "parent", "children", "outside", "marks", "chars", "tags", "link_chars", "link_tags", "parts")

    def __init__(self, tag: str, parent: Element | None, outside: bool):
        self.tag, self.parent, self.outside = tag, parent, outside
        self.children, self.parts = [], []
        self.marks: set[str] = set()
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        if parent:
            parent.children.append(self)


def _marks(tag: str, attributes: str) -> set[str]:
    """What hints that an element is page furniture: being a form, or words in its attributes."""
    if tag == "form":
        return {tag}
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return set()
    marks = set()
    for name in {n for m in MARK.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()}:
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if not words & STATES:
            marks |= words & (DECISIVE if words & ARTICLE else FURNITURE)
    return marks


def _drop_furniture(elements: list[Element]) -> None:
    """Puts marked elements outside, but for those around the article: they hold
    a main element, an article with a top heading, or most of the unlinked text
    and the top heading if the page has one."""
    plain, titled, around = ({id(e): 0 for e in elements} for _ in range(3))
    for node in reversed(elements):
        at = id(node)
        plain[at] = 0 if node.tag == "a" else plain[at] + sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        titled[at] |= node.tag == "h1" and not node.outside
        around[at] |= not node.outside and (node.tag == "main" or node.tag == "article" and titled[at])
        if node.parent:
            up = id(node.parent)
            plain[up], titled[up], around[up] = plain[up] + plain[at], titled[up] | titled[at], around[up] | around[at]
    for node in elements:
        at = id(node)
        most = 2 * plain[at] > plain[id(elements[0])] and (titled[at] or not titled[id(elements[0])] and not node.marks & DISCUSSION)
        node.outside |= bool(node.parent and node.parent.outside or node.marks and not around[at] and not most)
        if node.outside:
            node.parts = []


def parse(page: str) -> list[Element]:
    """The page's elements in document order; the first is a root above all.
    Text goes to ``parts`` of its element, as does a space for each break."""
    root = Element("", None, False)
    elements, open_ = [root], root
    opened: Counter[str] = Counter()
    at = 0

    def text(a: int, b: int) -> None:
        if a < b and not open_.outside:
            open_.parts.append(html.unescape(page[a:b]))

    def close(tag: str, stops: frozenset[str] = frozenset()) -> None:
        nonlocal open_
        if not opened[tag]:  # else every tag of a deep page would walk all the way up
            return
        node = open_
        while node.parent and node.tag != tag and node.tag not in stops:
            node = node.parent
        if node.parent and node.tag == tag:
            while open_ is not node.parent:
                opened[open_.tag] -= 1
                open_ = open_.parent

    while m := TAG.search(page, at):
        text(at, m.start())
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            close(tag)
            continue
        if tag not in INLINE and tag not in VOID:
            close("p", CONTAINERS)
        for ended in ENDS.get(tag, ()):
            close(ended, CONTAINERS - {ended})
        node = Element(tag, open_, open_.outside or tag in OUTSIDE)
        node.marks = _marks(tag, m[3])
        elements.append(node)
        open_.parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            open_ = node
            opened[tag] += 1
    text(at, len(page))
    _drop_furniture(elements)
    return elements


def _whole_article(node: Element, dense: dict[int, float], threshold: float) -> Element:
    """One section of an article can outweigh the whole: takes the article
    element around it, else every parent whose other children are as dense."""
    up = node
    while up.parent:
        if up.tag in ("article", "main"):
            return up
        up = up.parent
    while node.tag != "body" and node.parent and all(
            dense.get(id(c), threshold) >= threshold for c in node.parent.children if c.tag not in INLINE):
        node = node.parent
    return node


def main_text(page: str | None) -> str:
    """The article's text: references decoded, white space inside a block as one
    space, blocks joined by one space; empty if the page has none."""
    elements = parse(page or "")
    for node in reversed(elements):
        own = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent and not node.outside:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = next((e for e in elements if e.tag == "body"), elements[0])
    inside = [e for e in elements if not e.outside and e.chars]
    if not inside:
        return ""
    linked = body.link_chars / max(1, body.chars)

    def density(e: Element) -> float:
        tags, links = max(1, e.tags), max(1, e.link_tags)
        spread = e.chars / max(1, e.link_chars) * tags / links
        base = math.log(e.chars / max(1, e.chars - e.link_chars) * e.link_chars + linked * e.chars + math.e)
        return e.chars / tags * math.log(max(spread, 1.0)) / math.log(max(base, 1.0) + math.e - 1)

    dense = {id(e): density(e) for e in inside}
    node = max(inside, key=lambda e: dense[id(e)])
    threshold = dense[id(node)]
    while node is not body and node.parent:
        node = node.parent
        threshold = min(threshold, dense.get(id(node), threshold))
    block = [e for e in inside if e.tag not in INLINE and dense[id(e)] >= threshold]
    best = _whole_article(max(block or inside[:1], key=lambda e: sum(
        dense.get(id(c), 0.0) for c in e.children if c.tag not in INLINE)), dense, threshold)
    out: list[str] = []
    todo: list = [best]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.outside:
            edge = [] if part.tag in INLINE else [" "]
            todo += edge + part.parts[::-1] + edge
    return " ".join("".join(out).split())


def main_text_column(page: Column) -> Column:
    """Main text of a column of HTML pages; null pages give an empty text. Each row is
    read for itself, so repeated rows get equal texts and empty tables none."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)
