"""The main text of web pages, by the density of text in the tree of elements.

Every element has a density: characters per tag below it, adjusted by the share
of links (composite text density). Articles hold many dense blocks side by side,
so the container whose blocks have the greatest sum of densities is the article,
or its largest part. The least density on the way from there up to the body is
the threshold: blocks beside that way which reach it are parts of the article as
well. Where the page marks an article or main element around the found container,
that element gives the extent instead.

Elements that say by tag, role, class or id that they are no part of the article
(menus, adverts, comments ...) count for the densities above them, but are never
chosen and give no text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from logtable.llm.tables import read_table
from logtable.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can be the article; others are pieces of it.
CONTAINERS = frozenset("html body main article section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An open element of the first kind ends where one of the second kind begins in the same list, table or text.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table select button object".split())
# Deeper elements are no longer put inside each other, as in browsers.
DEPTH = 512
# Never text of the page.
UNSEEN = frozenset("title script style noscript template iframe object svg math audio video canvas".split())
OTHER_TAGS = frozenset("nav aside form button select textarea fieldset dialog menu".split())
# Those of the page; in an article they are its own.
PAGE_TAGS, PAGE_NAMES = frozenset(["header", "footer"]), frozenset(["header", "footer", "masthead", "banner"])
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words in a class or id that mark what surrounds an article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager sidebar aside related recommended recommendations share sharing social comment comments "
    "commentlist disqus respond replies newsletter subscribe subscription signup login cookie cookies consent gdpr notice "
    "popup modal toolbar copyright".split())
ABOUT_OTHERS = frozenset("has no with without open closed".split())


class Element:
    __slots__ = ("tag", "parent", "depth", "children", "chars", "link_chars", "tags", "link_tags", "other", "density", "kept")

    def __init__(self, tag: str, parent: Element | None, other: bool):
        self.tag, self.parent, self.other = tag, parent, other
        self.depth = parent.depth + 1 if parent else 0
        # Elements, and pieces of text as strings, in page order.
        self.children: list[Element | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density, self.kept = 0.0, False


def stands_apart(tag: str, attributes: list[tuple[str, str | None]], parent: Element) -> bool:
    """Whether an element says that it is no part of the article."""
    if tag in OTHER_TAGS:
        return True
    words: set[str] = set()
    for name, value in attributes:
        value = (value or "").lower()
        if name in ("class", "id") and tag not in HEADINGS:
            # An id of a heading is often its text, and "has-sidebar" is not the sidebar.
            for one in value.split():
                parts = set(re.findall("[a-z]+", one))
                words |= parts if not parts & ABOUT_OTHERS else set()
        elif name == "role" and value in OTHER_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    if tag in ("html", "body", "main"):
        return False
    if words & OTHER_NAMES:
        return True
    if tag not in PAGE_TAGS and not words & PAGE_NAMES:
        return False
    while parent is not None and parent.tag not in ("article", "main"):
        parent = parent.parent
    return parent is None


class PageReader(HTMLParser):
    """Builds the tree of elements; end tags may be absent, as HTML allows, or stray."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.in_link = False

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            # Their tags may be absent, so here they are one element; of the head, only the title has text.
            return
        if tag not in INLINE:
            self.close_implied(tag)
        if tag == "a":
            self.in_link = True
        node = Element(tag, self.open, tag in UNSEEN or stands_apart(tag, attributes, self.open))
        self.open.children.append(node)
        self.open.tags += 1
        self.open.link_tags += self.in_link
        if tag in UNSEEN or tag not in VOID and node.depth < DEPTH:
            self.open = node

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash of <p/>.
        self.handle_starttag(tag, attributes)

    def close_implied(self, tag: str) -> None:
        """End what can't hold ``tag``: paragraphs hold no blocks, items no other items, cells no other cells or rows."""
        node = self.open
        while node is not self.root and node.tag not in SCOPES:
            if node.tag == "p" or tag in ENDED_BY.get(node.tag, ()):
                self.open = node.parent
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        node = self.open
        while node is not self.root and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent
        if node is not self.root:
            self.open = node.parent

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)
        if self.open.tag not in UNSEEN:
            size = len(data) if not data.isspace() else 0
            self.open.chars += size
            self.open.link_chars += size * self.in_link


def in_order(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [c for c in reversed(node.children) if isinstance(c, Element)]
    return found


def composite_density(node: Element, body_links: float) -> float:
    """Characters per tag; links make it smaller, and the more so on a page with few of them."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_chars, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
    other_chars = max(chars - node.link_chars, 1)
    base = math.log(math.log(chars / other_chars * link_chars + body_links * chars + math.e))
    return chars / tags * max(math.log(chars / link_chars * tags / link_tags), 0.0) / base


def mark_article(root: Element) -> None:
    """Set ``kept`` on the elements that make up the article, each with all that is inside."""
    nodes = in_order(root)
    for node in reversed(nodes):
        if node.parent is not None:
            for count in ("chars", "link_chars", "tags", "link_tags"):
                setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
    body_links = root.link_chars / max(root.chars, 1)
    sums: dict[Element, float] = {}
    for node in nodes:
        node.other = node.other or node.parent is not None and node.parent.other
        node.density = composite_density(node, body_links)
        if node.tag in CONTAINERS and not node.other:
            # Text that lies in the container itself counts like one more block.
            own = sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace())
            sums[node] = float(own)
        if node.parent in sums and not node.other:
            sums[node.parent] += node.density
    best = max(sums, key=sums.__getitem__)
    marked, up = None, best
    while up is not None:
        if up.tag in ("article", "main") and marked is None:
            marked = up
        up = up.parent
    if marked is not None:
        marked.kept = True
        return
    best.kept = True
    way, threshold = [], math.inf
    up = best.parent
    while up is not None:
        way.append(up)
        threshold = min(threshold, up.density)
        up = up.parent
    for node in way:
        following = False
        for child in reversed([c for c in node.children if isinstance(c, Element) and c.tag not in INLINE]):
            if child.other or child in way:
                following = child in way
                continue
            # A heading belongs to what it stands above.
            child.kept = child.kept or child.density >= threshold or child.tag in HEADINGS and following
            following = child.kept


def pieces(root: Element) -> Iterator[str]:
    """The article's text in page order, with a space wherever a block or line ends."""
    waiting: list[tuple[Element | str, bool]] = [(root, root.kept)]
    while waiting:
        node, inside = waiting.pop()
        if isinstance(node, str):
            if inside:
                yield node
            continue
        if node.other:
            yield " "
            continue
        inside = inside or node.kept
        apart = node.tag not in INLINE or node.tag == "br"
        if apart:
            yield " "
            waiting.append((" ", inside))
        waiting += [(c, inside) for c in reversed(node.children)]


def main_text(html: str | None) -> str:
    """The text of a page's article, white space as single spaces; empty without any."""
    reader = PageReader()
    # A tag that the page breaks off in is no text.
    reader.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    reader.close()
    mark_article(reader.root)
    return " ".join("".join(pieces(reader.root)).split())


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``, the main text of ``html``.

    It holds the article's blocks in page order, joined by single spaces, with
    character references decoded. A null or empty page, or one without any text
    outside menus and the like, gives an empty text. Each page is judged by
    itself and read whole, however long; a column named as ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(text, extract(F.col(f"`{html}`")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and the number of characters in it."""
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
