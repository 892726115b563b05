"""Main text of web pages.

A streaming parser turns a page into lines, one for each block element, and
counts the tags around each.  The ratio of text to tags, smoothed over
neighbouring lines with a Gaussian, is high where a page has prose; lines
above the threshold mark the regions that hold the content.  A region is an
article with such a line, or a container beside it whose text lies mostly in
such lines.  Without an article it is the innermost container around all prose.
A region counts as a whole, so its headings, lists and short paragraphs stay.
Elements that are never content (menus, adverts, forms and the like) are left
out by what they declare themselves to be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Block elements that hold others and can be a region.
CONTAINERS = frozenset("article body center details div dl fieldset main ol section table td ul".split())
#: Elements without main text.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Classes, ids and roles that mark an element as no part of the main text.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo "
    "promotion related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside a mark in one name, as in site-footer; others, as in has-sidebar, speak of something else.
BESIDE_MARKS = frozenset(
    "area articles bar block bottom box buttons container form global inner items links list main page posts reader section signup site slot top user wrapper".split()
)
#: Site headers are left out, but an article's own header holds its title.
HEADS = frozenset(["header"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
REGIONS = frozenset(["article", "main"])
#: Elements without a needed end tag, and those that end when one begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
}
#: Elements that a head can hold; any other one begins the body.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())

#: Lines on either side that the smoothing reaches.
RADIUS = 2
_KERNEL = np.exp(-0.5 * np.arange(-RADIUS, RADIUS + 1) ** 2)
_KERNEL /= _KERNEL.sum()


def _marked(names: str, marks: frozenset[str]) -> bool:
    """Whether one of the names is a mark, alone or with words that only say where or what kind."""
    for name in names.lower().split():
        words = {w for w in re.split(r"[^a-z0-9]+", name) if w and not w[0].isdigit()}
        if words & marks and words <= marks | BESIDE_MARKS:
            return True
    return False


class _Lines(HTMLParser):
    """Collects ``(text, tags, region)`` for each line outside the elements left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # element, left out, region
        self.around = [0]  # for each region the one that holds it
        self.articles: list[int] = []
        self.text: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2]))
            self.tags = 0
        self.text.clear()

    def _end_head(self) -> None:
        for at, (tag, _, _) in enumerate(self.open):
            if tag == "head":
                del self.open[at:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag in BLOCKS:
            self._end_line()
            if self.open[-1][0] == "p":
                self.open.pop()
            while self.open[-1][0] in ENDED_BY.get(tag, ()):
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, hidden, region = self.open[-1]
        in_article = any(x[0] in REGIONS for x in self.open)
        if not hidden:
            hidden = tag in LEFT_OUT or (tag in HEADS and not in_article)
            for name, value in attrs:
                if name in ("class", "id", "role") and value and tag not in ("html", "body", *REGIONS):
                    hidden |= _marked(value, MARKS) or (not in_article and _marked(value, HEADS))
                elif name == "hidden":
                    hidden = True
        if hidden or tag in BLOCKS:
            if tag in CONTAINERS and not in_article:
                self.around.append(region)
                region = len(self.around) - 1
                if tag in REGIONS:
                    self.articles.append(region)
            self.open.append((tag, hidden, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if not self.open[-1][1]:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _enclosing(around: list[int], regions: np.ndarray) -> np.ndarray:
    """For each region whether it is the innermost one around all the given ones, or inside that."""
    held = np.bincount(regions, minlength=len(around))
    for region in range(len(around) - 1, 0, -1):
        held[around[region]] += held[region]
    innermost = int(np.flatnonzero(held == len(regions))[-1])
    inside = np.zeros(len(around), bool)
    for region, outer in enumerate(around):
        inside[region] = region == innermost or inside[outer]
    return inside


def main_text(html: str) -> str:
    """The page's main text, one line for each block; empty if there is none."""
    page = _Lines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in page.lines])
    smooth = np.convolve(np.pad(ratio, RADIUS, mode="edge"), _KERNEL, mode="valid")
    threshold = min(smooth.std(), smooth.max())
    selected = smooth >= threshold
    lengths, regions = np.array([len(text) for text, _, _ in page.lines]), np.array([region for _, _, region in page.lines])
    n = len(page.around)
    share = np.bincount(regions, lengths * selected, n) / np.maximum(np.bincount(regions, lengths, n), 1)
    articles = [region for region in page.articles if share[region]]
    if articles:
        content = share >= 0.5
        content[articles] = True
    else:
        content = _enclosing(page.around, regions[ratio >= threshold])
    return "\n".join(text for text, _, region in page.lines if content[region])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages (page_id, url, html)``.

    A null or empty page has an empty text.  Other columns are ignored.
    """
    texts = pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(_extracted, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each row of the ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
