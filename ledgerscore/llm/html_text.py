"""Main text of web pages, by text-to-tag ratio over parser events.

The standard library's parser streams a page as events; text between two block
tags is one line.  Article text has long lines with few tags, menus and link
lists the opposite.  The ratio of characters to tags is smoothed over
neighbouring lines with a Gaussian, and the lines above one standard deviation
mark the content region.  Ratios are capped first: beyond some length a line is
surely text, and a very long one must not raise the bar for the others.  From that region all lines are taken, short
paragraphs and headings included, except those of elements that are never part
of an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.text import read_table

# Characters a tag from which on a line counts as plain text, however long.
TEXT_RATIO = 100
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr").split())
NEVER_TEXT = frozenset("script style noscript template title svg iframe object canvas audio video math".split())
NOT_ARTICLE = NEVER_TEXT | frozenset("nav footer aside form button select textarea dialog menu".split())
ARTICLE = frozenset(("article", "main"))
# Classes, ids and roles that mark an element as no part of the article.  The whole
# name must say so: "share-buttons" does, "with-sidebar" and "no-comments" don't.
ASIDE_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|cookies?|"
    r"consent|notice|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|"
    r"recommended|comments?|disqus|replies|widget|toolbar|pagination|complementary|contentinfo)")
ASIDE_PARTS = r"(?:area|block|box|buttons?|container|links?|list|posts?|section|slot|wrapper)"
ASIDE_NAME = re.compile(rf"(?:^|\s){ASIDE_WORDS}(?:[_-](?:{ASIDE_WORDS}|{ASIDE_PARTS}))*(?=$|\s)", re.I)
# How an element's own text is left out: blocks inside of an inline aside are judged like other blocks.
SHOWN, INLINE_ASIDE, HIDDEN = range(3)


class Lines(HTMLParser):
    """Collects lines of text as (text, tags before and inside, article number, aside number); 0 is outside of any.

    Asides are elements named like one; ``around`` has the next aside around each.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.around = [0]
        self._text: list[str] = []
        self._tags = 0
        # Open block elements: name, whether their text is left out, article number, aside number.
        self._open: list[tuple[str, int, int, int]] = [("", SHOWN, 0, 0)]
        # How often each name is open, so that a closing tag without its opening one is not searched for.
        self._names: Counter[str] = Counter()
        self._articles = 0

    def _end_line(self) -> None:
        words = " ".join("".join(self._text).split())
        self._text = []
        if words:
            self.lines.append((words, self._tags, *self._open[-1][2:]))
            self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        named_aside = bool(named) and tag not in ("html", "body") and ASIDE_NAME.search(named) is not None
        if tag in INLINE and not named_aside:
            if tag == "br":
                self._text.append(" ")
            return
        if tag not in INLINE:
            self._end_line()
            if self._open[-1][0] == "p":
                self._names[self._open.pop()[0]] -= 1
        if tag in VOID:
            return
        _, hidden, article, aside = self._open[-1]
        if hidden == HIDDEN or tag in NOT_ARTICLE or (tag == "header" and not article):
            hidden = HIDDEN
        elif tag in INLINE:
            hidden = INLINE_ASIDE if named_aside else hidden
        else:
            hidden = SHOWN
        if tag in ARTICLE and not article and not hidden:
            self._articles += 1
            article = self._articles
        if named_aside and not hidden == HIDDEN:
            self.around.append(aside)
            aside = len(self.around) - 1
        self._open.append((tag, hidden, article, aside))
        self._names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_line()
        if self._names[tag] and (tag not in INLINE or self._open[-1][0] == tag):
            closed = ""
            while closed != tag:
                closed = self._open.pop()[0]
                self._names[closed] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def content_lines(sizes: np.ndarray, tags: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """Which lines stand out by their smoothed ratio of characters to tags."""
    ratio = np.minimum(sizes / np.maximum(tags, 1), TEXT_RATIO)
    reach = int(3 * spread)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.max())


def without_asides(lines: list[tuple[str, int, int, int]], around: list[int]) -> list[tuple[str, int, int, int]]:
    """The lines outside of asides.  An element that holds most of the article is none, whatever its name."""
    if len(around) == 1 or not lines:
        return lines
    texts, tags, article, aside = zip(*lines)
    sizes, article = np.array([len(t) for t in texts]), np.array(article)
    weight = sizes * content_lines(sizes, np.array(tags))
    if best := np.bincount(article, weights=weight).argmax():
        weight = weight * (article == best)
    held, shown = np.bincount(aside, weights=weight, minlength=len(around)), [True]
    for n in range(len(around) - 1, 0, -1):
        held[around[n]] += held[n]
    for n in range(1, len(around)):
        shown.append(shown[around[n]] and 2 * held[n] > held[0])
    return [line for line in lines if shown[line[3]]]


def main_text(html: str) -> str:
    """The article of a page: lines joined by blank lines; empty if the page has none."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    lines = without_asides(parser.lines, parser.around)
    if not lines:
        return ""
    texts, tags, articles, _ = zip(*lines)
    sizes, article = np.array([len(t) for t in texts]), np.array(articles)
    content = content_lines(sizes, np.array(tags))
    weight = sizes * content
    if 2 * weight[article > 0].sum() >= weight.sum():  # every article element with a line that stands out
        region = np.isin(article, article[content & (article > 0)])
    else:  # the text lies elsewhere: from the first to the last line that stands out
        found = np.flatnonzero(content)
        region = (np.arange(len(texts)) >= found[0]) & (np.arange(len(texts)) <= found[-1])
    return "\n\n".join(t for t, inside in zip(texts, region) if inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: (page_id, url, text).

    A null or empty page, and one without an article, gives an empty text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    asked = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return asked.mapInArrow(work, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
