"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams a page as events, from which every block
of text becomes a line with its ratio of characters to tags. The ratios' logs
are smoothed along the page by a Gaussian and split into two clusters. Lines of
the upper one mark content. The region around them, which is the article element
that they stand in or else the smallest section that holds them all, is kept
whole, headlines and short paragraphs included; only its lists of links go.
Parts that are no article by their markup, such as menus, forms or reader
comments, take no part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.session import ship_package, table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var ruby rb rt rp "
    "script style noscript template svg math iframe object audio video canvas map button select textarea".split()
)
HIDDEN = frozenset(
    "head title script style noscript template svg math iframe object audio video canvas map nav menu aside footer form "
    "fieldset button select textarea input dialog".split()
)
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar aside footer masthead cookie cookies consent notice alert popup modal overlay newsletter subscribe "
    "signup login share sharing social related recommended comment comments respond disqus replies pagination pager "
    "ad-banner ad-container cookie-banner cookie-notice comment-list comments-area disqus_thread related-posts share-buttons "
    "site-footer site-header site-navigation social-links".split()
)
NOT_ARTICLE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu menubar".split())
SECTIONS = frozenset("div section td".split())
ARTICLES = frozenset(["article", "main"])

SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
SMOOTHING /= SMOOTHING.sum()
PROSE_RATIO = 100  # from here on, a longer paragraph is no more of an article than a shorter one
LEAST_FACTOR = 3  # between the typical ratios of two clusters; closer ones are one
LONG_TEXT = 500  # characters that no menu or advertisement has


class _Element(NamedTuple):
    tag: str
    hidden: bool
    section: int
    article: int
    named: int  # the innermost element around with a telling name: a class or id in NOT_ARTICLE
    link: bool


class _Line(NamedTuple):
    text: str
    section: int
    article: int
    named: int
    tags: int
    linked: int  # characters within links


class _Lines(HTMLParser):
    """Blocks of text with the elements that they stand in.

    Sections (articles among them) and elements with a telling name are
    numbered from 1 in page order, so what encloses an element has a smaller
    number; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, 0, 0, 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of open elements, by tag
        self.blocks: list[int] = []  # places of open elements that are not inline
        self.lines: list[_Line] = []
        self.section_in, self.named_in = [0], [0]  # what encloses each section and named element
        self.around: dict[int, int] = {}  # the innermost named element that is or holds an article
        self.text: list[str] = []
        self.tags = self.linked = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inner = self.open[-1]
            self.lines.append(_Line(text, inner.section, inner.article, inner.named, self.tags, self.linked))
        self.text, self.tags, self.linked = [], 0, 0

    def _hides(self, tag: str, attributes: list[tuple[str, str | None]], in_article: int) -> bool:
        if tag in HIDDEN or (tag == "header" and not in_article):
            return True
        for name, value in attributes:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name == "role" and value in NOT_ARTICLE_ROLES:
                return True
        return False

    def handle_starttag(self, tag, attributes):
        self.tags += 1
        if tag in VOID:
            self.text.append(" " if tag in ("br", "hr") else "")
            if tag == "hr":
                self._end_line()
            return
        if tag not in INLINE:
            self._end_line()
            self._close("p", stop_at_block=True)
        _, hidden, section, article, named, link = self.open[-1]
        hidden = hidden or self._hides(tag, attributes, article)
        if any(name in ("class", "id") and value and not NOT_ARTICLE.isdisjoint(value.lower().split()) for name, value in attributes):
            self.named_in.append(named)
            named = len(self.named_in) - 1
        if tag in ARTICLES or (tag in SECTIONS and not (tag == "td" and article)):
            self.section_in.append(section)
            section = len(self.section_in) - 1
        if tag in ARTICLES:
            article = section
            self.around[article] = named
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(_Element(tag, hidden, section, article, named, link or tag == "a"))

    def _close(self, tag: str, stop_at_block: bool) -> None:
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if stop_at_block and self.blocks and self.blocks[-1] > place:
            return
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
        while self.blocks and self.blocks[-1] >= place:
            self.blocks.pop()

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_line()
        self._close(tag, stop_at_block=tag == "p" or tag in INLINE - HIDDEN)

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)
            self.linked += len(data) if self.open[-1].link else 0

    def close(self):
        super().close()
        self._end_line()


def _without_named(parser: _Lines) -> list[_Line]:
    """The lines outside elements that are no article by their name.

    A name alone never hides the page's longest article or most of its text.
    """
    articles, named = Counter(), [0] * len(parser.named_in)
    for line in parser.lines:
        articles[line.article] += len(line.text)
        named[line.named] += len(line.text)
    for inner in range(len(named) - 1, 0, -1):
        named[parser.named_in[inner]] += named[inner]
    del articles[0]
    kept = [2 * size > named[0] and (size >= LONG_TEXT or not articles) for size in named]
    kept[0] = True
    name = parser.around[max(articles, key=articles.get)] if articles else 0
    while name:
        kept[name], name = True, parser.named_in[name]
    for inner in range(1, len(kept)):
        kept[inner] = kept[inner] and kept[parser.named_in[inner]]
    return [line for line in parser.lines if kept[line.named]]


def _threshold(levels: np.ndarray) -> float:
    """The middle between the two clusters of least squares; the lowest level if there is but one."""
    ordered = np.sort(levels)
    if len(ordered) > 1:
        sums, below = np.cumsum(ordered), np.arange(1, len(ordered))
        low, high = sums[:-1] / below, (sums[-1] - sums[:-1]) / (len(ordered) - below)
        best = np.argmax(below * (len(ordered) - below) * (high - low) ** 2)
        if high[best] - low[best] > np.log(LEAST_FACTOR):
            return (low[best] + high[best]) / 2
    return ordered[0]


def _region(parser: _Lines, chosen: set[int]) -> set[int]:
    """The smallest section that holds all the chosen ones, with the sections in it; none if only the page does."""
    held = [int(section in chosen) for section in range(len(parser.section_in))]
    for root in range(len(held) - 1, 0, -1):
        if chosen and held[root] == len(chosen):
            region = {root}
            for section in range(root + 1, len(held)):
                if parser.section_in[section] in region:
                    region.add(section)
            return region
        held[parser.section_in[root]] += held[root]
    return set()


def main_text(html: str) -> str:
    """The blocks of a page's article, each on a line of its own; empty if there are none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = _without_named(parser)
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    levels = np.convolve(np.pad(np.log1p(np.minimum(ratios, PROSE_RATIO)), 2, mode="edge"), SMOOTHING, mode="valid")
    threshold = _threshold(levels)
    content = {(line.section, line.article) for line, level in zip(lines, levels) if level >= threshold}
    sections, articles = {section for section, _ in content}, {article for _, article in content if article}
    region = _region(parser, {section for section, article in content if not article})
    links = Counter()
    for line in lines:
        links[line.section] += 2 * line.linked - len(line.text)

    def belongs(line: _Line) -> bool:
        around = line.article in articles or (not line.article and line.section in region)
        return line.section in sections or (around and links[line.section] <= 0)

    return "\n".join(line.text for line in lines if belongs(line))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Returns
    page_id, url, text and n_chars, the length of the text in code points. A
    null or empty page, or one without an article, has an empty text.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(str(html)) if html.is_valid else "" for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.selectExpr("page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_main_text(table(spark, data_dir, "pages"))
